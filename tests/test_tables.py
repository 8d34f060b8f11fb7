"""Jobs that write tables: partitioned landing, quarantine and de-duplication."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridstat.operators.grid import valid_points
from gridstat.plans import jobs, outputs
from gridstat.sinks.files import CSV_OPTIONS, write_partitioned


def test_points_by_month_replaces_only_loaded_months(spark, sf0001, scratch):
    out = os.path.join(scratch, "points")
    first = {r["file_month"]: r["points"] for r in jobs.points_by_month(spark, sf0001, out).collect()}
    trips = spark.read.parquet(os.path.join(sf0001, "trips.parquet"))
    want = {r["file_month"]: r["count"] for r in valid_points(trips).groupBy("file_month").count().collect()}
    assert first == want
    # Loading January again, as after a stop, leaves it loaded exactly once.
    jan = valid_points(trips).filter("file_month = '2009-01'").select(
        "trip_id", "pickup_ts", "start_lat", "start_lon", "file_month")
    write_partitioned(jan, out, ["file_month"])
    write_partitioned(jan, out, ["file_month"])
    again = {r["file_month"]: r["count"] for r in spark.read.parquet(out).groupBy("file_month").count().collect()}
    assert again == want


def test_quarantine_and_clean_rows_add_up(spark, sf0001, scratch):
    out = os.path.join(scratch, "split")
    bad = jobs.quarantine_bad_points(spark, sf0001, out)
    clean = spark.read.parquet(os.path.join(out, "reason=usable"))
    trips = spark.read.parquet(os.path.join(sf0001, "trips.parquet"))
    assert bad.count() + clean.count() == trips.count()
    assert set(clean.columns) == set(trips.columns)
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_position", "non_finite_position", "zero_position", "out_of_range"}
    assert clean.filter((F.col("start_lat") == 0) & (F.col("start_lon") == 0)).count() == 0


def test_dedupe_keeps_every_column_and_counts_copies(spark, sf0001, scratch):
    out = os.path.join(scratch, "dedupe")
    got = jobs.dedupe_trips(spark, sf0001, out)
    written = spark.read.parquet(out)
    trips = spark.read.parquet(os.path.join(sf0001, "trips.parquet"))
    assert set(written.columns) == set(trips.columns) | {"copies"}
    assert written.agg(F.sum("copies")).first()[0] == trips.count()
    assert got.count() == trips.distinct().count()


def test_full_run_writes_every_output(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "run")
    folder = sf0001
    summary = outputs.full_run(spark, f"{folder}/trips.parquet", f"{folder}/zones.parquet", out,
                               draw_maps=True, print_report=True).first()
    for name in (outputs.HOT_CELLS_FILE, outputs.HOT_ZONES_FILE, outputs.GEOJSON_FILE,
                 outputs.CELL_LAYER_FILE, outputs.ZONE_LAYER_FILE):
        assert os.path.isdir(os.path.join(out, name)), name
    cells, zones = outputs.read_results(spark, out)
    assert summary["hot_cells"] == cells.count()
    assert summary["zones"] == zones.count()
    assert summary["total_count"] == cells.agg(F.sum("count")).first()[0]
    assert "Top 5 hot zones" in capsys.readouterr().out
    geo = outputs.read_geojson(spark, out).orderBy("position").collect()
    saved = outputs.read_hot_cells(spark, out).orderBy("line_no").collect()
    assert [(g["count"], g["g_score"]) for g in geo] == [(c["count"], c["g_score"]) for c in saved]
    layer_schema = ("zone_id bigint, zone_name string, min_lat double, max_lat double, min_lon double, "
                    "max_lon double, z_score double, is_hot boolean, label string")
    layer = spark.read.options(**CSV_OPTIONS).schema(layer_schema).csv(os.path.join(out, outputs.ZONE_LAYER_FILE))
    want = jobs.zone_map_layer(spark, folder)
    assert sorted(layer.collect(), key=repr) == sorted(want.collect(), key=repr)
    # A second run over the same folder replaces the results.
    outputs.full_run(spark, f"{folder}/trips.parquet", f"{folder}/zones.parquet", out, months=["2009-01"])
    assert outputs.read_hot_cells(spark, out).count() <= 50



def test_monthly_change_does_not_bridge_a_gap(spark, scratch):
    # Made-up pickups: cell A is busy in January and March only, cell B in all three months.
    rows = []
    for month in (1, 2, 3):
        ts = dt.datetime(2009, month, 5, 8, 0)
        rows += [(ts, 40.755, -73.985)] * 12
        if month != 2:
            rows += [(ts, 40.705, -73.935)] * 15
    folder = os.path.join(scratch, "gap")
    (spark.createDataFrame(rows, "pickup_ts timestamp_ntz, start_lat double, start_lon double")
     .write.parquet(os.path.join(folder, "trips.parquet")))
    got = {(r["pickup_month"], r["cell_lat"]): r for r in jobs.hot_cell_monthly_change(spark, folder).collect()}
    assert got[("2009-03", 4070)]["prev_g_score"] is None
    assert got[("2009-02", 4075)]["prev_g_score"] == got[("2009-01", 4075)]["g_score"]
    assert got[("2009-03", 4075)]["g_change"] == got[("2009-03", 4075)]["g_score"] - got[("2009-02", 4075)]["g_score"]
    assert got[("2009-01", 4075)]["prev_g_score"] is None


def test_hot_jobs_save_what_they_return(spark, data_root, scratch, capsys):
    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "hot")
    cells = jobs.hot_cells(spark, folder, out).collect()
    assert [r["rank"] for r in cells] == list(range(1, len(cells) + 1))
    geo = outputs.read_geojson(spark, out).orderBy("position").collect()
    assert [(g["count"], g["g_score"]) for g in geo] == [(c["count"], c["g_score"]) for c in cells]
    zones = jobs.hot_zones(spark, folder, out).collect()
    saved = outputs.read_hot_zones(spark, out).orderBy("line_no").collect()
    assert zones and [tuple(r) for r in zones] == [(*tuple(r)[1:], r["line_no"]) for r in saved]
    printed = capsys.readouterr().out
    assert "Top 5 hot zones" in printed
    assert "with NULL bounds" in printed
