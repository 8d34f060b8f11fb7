"""Streaming jobs: final results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import collections
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridstat.plans import jobs
from gridstat.operators.grid import assign_cells, cell_grid, valid_points
from gridstat.plans import hot_cells as hc
from gridstat.plans import hot_zones as hz
from gridstat.sources.zones import read_zones
from gridstat.streaming import trips_stream as st


def _write_months(table, folder, months):
    os.makedirs(folder, exist_ok=True)
    for m in months:
        part = table.filter(pc.equal(table["file_month"], m))
        pq.write_table(part, os.path.join(folder, f"trips-{m}.parquet"))


@pytest.fixture()
def feed(sf0001, scratch):
    """A folder of monthly trip files, written in two halves."""
    table = pq.read_table(os.path.join(sf0001, "trips.parquet"))
    months = sorted(set(table["file_month"].to_pylist()))
    src = os.path.join(scratch, "incoming")
    _write_months(table, src, months[:6])
    return table, months, src


def _rows(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def _drop_last_commit(checkpoint):
    # Forget that the last batch finished, as if the job died while writing it.
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_points_ingest_is_exactly_once_across_restarts(spark, sf0001, scratch, feed):
    table, months, src = feed
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_points_ingest(spark, src, out, ck, max_files_per_trigger=2)
    _drop_last_commit(ck)
    _write_months(table, src, months[6:])
    st.run_points_ingest(spark, src, out, ck, max_files_per_trigger=2)
    cols = ["trip_id", "file_month", "start_lat", "start_lon"]
    want = valid_points(spark.read.parquet(os.path.join(sf0001, "trips.parquet")))
    assert _rows(st.read_points(spark, out), cols) == _rows(want, cols)
    bad = st.read_quarantine(spark, out)
    assert bad.count() + st.read_points(spark, out).count() == table.num_rows
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"null_position",
                                                                                 "non_finite_position"}


def test_cell_counts_upserts_match_batch(spark, sf0001, scratch, feed):
    table, months, src = feed
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_cell_counts(spark, src, out, ck, max_files_per_trigger=3)
    _drop_last_commit(ck)
    _write_months(table, src, months[6:])
    st.run_cell_counts(spark, src, out, ck, max_files_per_trigger=3)
    cols = ["cell_lat", "cell_lon", "count"]
    want = cell_grid(spark.read.parquet(os.path.join(sf0001, "trips.parquet")))
    assert _rows(st.read_cell_counts(spark, out), cols) == _rows(want, cols)


def test_running_counts_stay_complete_over_many_batches(spark, scratch, monkeypatch):
    """Small files one by one, with a whole table now and then, a batch that dies half-way and its replay."""
    monkeypatch.setattr(st, "MERGE_EVERY", 5)
    src, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    os.makedirs(src)
    path, written = os.path.join(out, "cell_counts"), collections.Counter()

    def deliver(i):
        places = [(40.705 + 0.01 * (i % 4), -74.005), (40.805, -74.005)]
        spark.createDataFrame(places, "start_lat double, start_lon double").coalesce(1).write.parquet(os.path.join(scratch, f"new-{i}"))
        (file,) = [f for f in os.listdir(os.path.join(scratch, f"new-{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(scratch, f"new-{i}", file), os.path.join(src, f"trips-{i:03}.parquet"))
        written.update((int(lat / 0.01), int(lon / 0.01)) for lat, lon in places)

    def current():
        return {(r["cell_lat"], r["cell_lon"]): r["count"] for r in st.read_cell_counts(spark, out).collect()}

    for i in range(6):
        deliver(i)
    st.run_cell_counts(spark, src, out, ck, max_files_per_trigger=1)
    assert current() == dict(written)
    deliver(6)
    with monkeypatch.context() as dying:
        dying.setattr(st, "_upsert", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            st.run_cell_counts(spark, src, out, ck)
    assert sum(current().values()) == sum(written.values()) - 2
    _drop_last_commit(ck)
    st.run_cell_counts(spark, src, out, ck)
    assert current() == dict(written)
    rows = {(r["is_whole"], r["batch_id"]): r["count"]
            for r in spark.read.parquet(path).groupBy("is_whole", "batch_id").count().collect()}
    assert rows == {("true", 5): 5} | {("false", i): 2 for i in (0, 1, 2, 3, 4, 6)}


def test_hot_cells_follow_the_feed(spark, sf0001, scratch, feed):
    table, months, src = feed
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_hot_cells(spark, src, out, ck, max_files_per_trigger=4)
    _write_months(table, src, months[6:])
    st.run_hot_cells(spark, src, out, ck, max_files_per_trigger=4)
    cols = ["cell_lat", "cell_lon", "count", "rank"]
    want = hc.hot_cells(spark.read.parquet(os.path.join(sf0001, "trips.parquet")))
    assert _rows(st.read_hot_cells(spark, out), cols) == _rows(want, cols)


def test_zone_counts_match_batch(spark, sf0001, scratch, feed):
    table, months, src = feed
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    zones = read_zones(spark, os.path.join(sf0001, "zones.parquet"))
    st.run_zone_counts(spark, src, zones, out, ck, max_files_per_trigger=4)
    _drop_last_commit(ck)
    _write_months(table, src, months[6:])
    st.run_zone_counts(spark, src, zones, out, ck, max_files_per_trigger=4)
    cols = ["zone_id", "zone_name", "area", "count"]
    want = hz.zone_counts(spark.read.parquet(os.path.join(sf0001, "trips.parquet")), zones)
    assert _rows(st.read_zone_counts(spark, out), cols) == _rows(want, cols)


def test_dedupe_passes_each_trip_once(spark, scratch, feed):
    table, months, src = feed
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_dedupe_trips(spark, src, out, ck, max_files_per_trigger=3)
    _drop_last_commit(ck)
    _write_months(table, src, months[6:])
    st.run_dedupe_trips(spark, src, out, ck, max_files_per_trigger=3)
    got = st.read_deduped(spark, out).collect()
    ids = [r["trip_id"] for r in got]
    assert len(ids) == len(set(ids)) == len(set(table["trip_id"].to_pylist()))
    source = {(r["trip_id"], r["file_month"], r["total_amt"])
              for r in table.select(["trip_id", "file_month", "total_amt"]).to_pylist()}
    assert all((r["trip_id"], r["file_month"], r["total_amt"]) in source for r in got)


def test_daily_counts_close_days_in_order(spark, sf0001, scratch):
    table = pq.read_table(os.path.join(sf0001, "trips.parquet"))
    src = os.path.join(scratch, "ordered")
    # Files in pickup order with no late rows: every closed day is complete.
    ordered = table.filter(pc.equal(pc.strftime(table["pickup_ts"], "%Y-%m"), table["file_month"]))
    _write_months(ordered, src, sorted(set(ordered["file_month"].to_pylist())))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    st.run_daily_cell_counts(spark, src, out, ck, lateness="1 day", max_files_per_trigger=1)
    got = st.read_daily_cell_counts(spark, out)
    days = {r["pickup_date"] for r in got.select("pickup_date").distinct().collect()}
    assert days
    pts = spark.createDataFrame(ordered.select(["pickup_ts", "start_lat", "start_lon"]).to_pandas())
    batch = (assign_cells(pts).withColumn("pickup_date", F.to_date("pickup_ts"))
             .groupBy("pickup_date", "cell_lat", "cell_lon").count())
    cols = ["pickup_date", "cell_lat", "cell_lon", "count"]
    want = _rows(batch.filter(F.col("pickup_date").isin(list(days))), cols)
    assert _rows(got, cols) == want


def _recorded_store(checkpoint):
    with open(os.path.join(checkpoint, "offsets", "0")) as f:
        return f.read()


def test_state_lives_in_rocksdb_unless_the_session_chooses(spark, scratch, feed):
    table, months, src = feed
    assert spark.conf.get(st.STATE_STORE_CONF, None) is None
    ck = os.path.join(scratch, "ck")
    st.run_dedupe_trips(spark, src, os.path.join(scratch, "out"), ck)
    assert st.ROCKSDB_STATE_STORE in _recorded_store(ck)
    assert spark.conf.get(st.STATE_STORE_CONF, None) is None
    spark.conf.set(st.STATE_STORE_CONF, st.MEMORY_STATE_STORE)
    try:
        own = os.path.join(scratch, "ck-own")
        st.run_cell_counts(spark, src, os.path.join(scratch, "out-own"), own)
        assert st.MEMORY_STATE_STORE in _recorded_store(own)
        assert st.ROCKSDB_STATE_STORE not in _recorded_store(own)
        assert spark.conf.get(st.STATE_STORE_CONF, None) == st.MEMORY_STATE_STORE
    finally:
        spark.conf.unset(st.STATE_STORE_CONF)


def test_daily_counts_do_not_depend_on_the_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(tuple(sorted(r.asDict().items())) for r in jobs.stream_daily_cell_counts(spark, sf0001).collect())
        days = spark.read.parquet(f"{sf0001}/trips.parquet").selectExpr("to_date(pickup_ts) AS pickup_date", "start_lat", "start_lon")
        want = sorted(tuple(sorted(r.asDict().items())) for r in cell_grid(days, by=("pickup_date",)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
