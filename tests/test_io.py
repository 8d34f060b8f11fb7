"""Readers and writers: round trips, empty results and clear failures."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from gridstat.functions.geojson import FEATURE_DDL, point_feature
from gridstat.plans import hot_cells as hc
from gridstat.plans import jobs, outputs
from gridstat.sinks.files import (read_feature_collection, write_feature_collection,
                                  write_features_ndjson)
from gridstat.sources.trips import read_points
from gridstat.sources.zones import read_zones

HOT_ZONES_DDL = ("zone_id bigint, zone_name string, area int, count bigint, density double, "
                 "z_score double, rank int")


def test_zone_names_survive_the_csv_round_trip(spark, scratch):
    names = ["plain", "with, comma", 'with "quotes"', "  padded  ", "Ærø Ünïcødé", "x" * 600,
             None, "line\nbreak"]
    rows = [(i, n, 1, 10 * i, 1.5 * i, None if i % 2 else 0.25 * i, i + 1) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, HOT_ZONES_DDL)
    outputs.write_hot_zones(df, scratch)
    back = outputs.read_hot_zones(spark, scratch).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, len(rows) + 1))
    assert [r["zone_name"] for r in back] == names
    assert [r["z_score"] for r in back] == [r[5] for r in rows]


def test_empty_zone_result_keeps_its_header(spark, scratch):
    empty = spark.createDataFrame([], HOT_ZONES_DDL)
    outputs.write_hot_zones(empty, scratch)
    files = glob.glob(os.path.join(scratch, outputs.HOT_ZONES_FILE, "*.csv"))
    text = "".join(open(f).read() for f in files)
    assert text.strip() == "zone_id,zone_name,area,count,density,z_score"
    assert outputs.read_hot_zones(spark, scratch).count() == 0


def test_hot_cells_csv_keeps_rank_order_and_exact_scores(spark, scratch):
    rows = [(4075, -7398, 456, 5.013430003053828, 2), (4074, -7398, 367, 1 / 3, 1), (1, 2, 10, -0.1, 3)]
    df = spark.createDataFrame(rows, "cell_lat int, cell_lon int, count bigint, g_score double, rank int")
    outputs.write_hot_cells(df, scratch)
    files = glob.glob(os.path.join(scratch, outputs.HOT_CELLS_FILE, "*.csv"))
    assert len(files) == 1
    assert open(files[0]).readline().strip() == "cell_lat,cell_lon,count,g_score"
    back = outputs.read_hot_cells(spark, scratch).orderBy("line_no").collect()
    assert [(r["cell_lat"], r["g_score"]) for r in back] == [(4074, 1 / 3), (4075, 5.013430003053828), (1, -0.1)]


def test_geojson_collection_round_trip_and_empty(spark, scratch):
    rows = [(4075, -7398, 100, 1.5, 1), (4076, -7397, 200, 2.0, 2)]
    df = spark.createDataFrame(rows, "cell_lat int, cell_lon int, count bigint, g_score double, rank int")
    path = os.path.join(scratch, "a.geojson")
    write_feature_collection(df.select("rank", point_feature().alias("feature")), path)
    docs = [json.loads(line) for f in glob.glob(os.path.join(path, "*.txt")) for line in open(f)]
    assert len(docs) == 1 and docs[0]["type"] == "FeatureCollection"
    coords = [f["geometry"]["coordinates"] for f in docs[0]["features"]]
    assert coords == [[pytest.approx(-73.98), pytest.approx(40.75)], [pytest.approx(-73.97), pytest.approx(40.76)]]
    assert [f["properties"]["count"] for f in docs[0]["features"]] == [100, 200]
    back = read_feature_collection(spark, path).orderBy("position").collect()
    assert [r["position"] for r in back] == [1, 2]

    empty_path = os.path.join(scratch, "empty.geojson")
    write_feature_collection(df.limit(0).select("rank", point_feature().alias("feature")), empty_path)
    doc = json.loads("".join(open(f).read() for f in glob.glob(os.path.join(empty_path, "*.txt"))))
    assert doc == {"type": "FeatureCollection", "features": []}


def test_unbounded_features_are_newline_delimited(spark, scratch):
    df = spark.range(0, 500).select(F.col("id").cast("int").alias("cell_lat"), F.lit(-7398).alias("cell_lon"),
                                    F.lit(12).cast("long").alias("count"), F.lit(0.5).alias("g_score"))
    path = os.path.join(scratch, "features")
    write_features_ndjson(df.select(point_feature().alias("feature")), path)
    lines = [json.loads(line) for f in glob.glob(os.path.join(path, "*.txt")) for line in open(f)]
    assert len(lines) == 500 and all(x["type"] == "Feature" for x in lines)


def test_missing_result_is_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match="hot_cells.csv"):
        outputs.read_results(spark, scratch)


def test_points_need_numeric_positions(spark, scratch):
    bad = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([(1, "x", 2.0)], "trip_id bigint, start_lat string, start_lon double").write.parquet(bad)
    with pytest.raises(ValueError, match="start_lat"):
        read_points(spark, bad)
    missing = os.path.join(scratch, "missing.parquet")
    spark.createDataFrame([(1, 2.0)], "trip_id bigint, start_lat double").write.parquet(missing)
    with pytest.raises(ValueError, match="start_lon"):
        read_points(spark, missing)


def test_trips_from_file_glob_or_folder(spark, scratch, sf0001):
    src = spark.read.parquet(os.path.join(sf0001, "trips.parquet"))
    folder = os.path.join(scratch, "trips")
    src.write.partitionBy("file_month").parquet(folder)
    n = src.count()
    assert read_points(spark, folder).count() == n
    assert read_points(spark, os.path.join(folder, "file_month=2009-0*")).count() == src.filter(
        "file_month < '2009-10'").count()
    assert read_points(spark, os.path.join(sf0001, "trips.parquet")).count() == n


def test_zones_csv_with_explicit_order(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w") as f:
        # Header order differs from the values' real order.
        f.write("zone_id,zone_name,min_lat,max_lat,min_lon,max_lon,area\n")
        f.write("1,Downtown,40.70,-74.02,40.72,-73.99,3\n")
    order = ["zone_id", "zone_name", "min_lat", "min_lon", "max_lat", "max_lon", "area"]
    z = read_zones(spark, path, fmt="csv", column_order=order).collect()[0]
    assert (z["min_lat"], z["max_lat"], z["min_lon"], z["max_lon"]) == (40.70, 40.72, -74.02, -73.99)
    with pytest.raises(ValueError, match="area"):
        read_zones(spark, _no_area(spark, scratch))


def _no_area(spark, scratch):
    p = os.path.join(scratch, "no_area.parquet")
    spark.createDataFrame([(1, "a", 0.0, 1.0, 0.0, 1.0)],
                          "zone_id bigint, zone_name string, min_lat double, max_lat double, "
                          "min_lon double, max_lon double").write.parquet(p)
    return p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_export_round_trips_every_retained_cell(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    out = os.path.join(scratch, "features")
    got = jobs.geojson_features(spark, path, out)
    assert got.schema.simpleString() == (
        "struct<cell_lat:int,cell_lon:int,feature:" + FEATURE_DDL + ">")
    scored = hc.gi_star_cells(read_points(spark, os.path.join(path, "trips.parquet")))
    want = scored.select("cell_lat", "cell_lon", point_feature().alias("feature"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    lines = [line for f in glob.glob(os.path.join(out, "*.txt")) for line in open(f)]
    assert len(lines) == scored.count()
