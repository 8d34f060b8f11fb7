"""Physical plans: pruned scans, pushed filters, no nested loops, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridstat.plans import hot_cells as hc
from gridstat.plans import hot_zones as hz
from gridstat.plans import jobs
from gridstat.sources.trips import read_points
from gridstat.sources.zones import read_zones
from tests.oracle import close, normalized
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


# The hot-cell and hot-zone jobs save their result and return it read back;
# their computation is checked on the plans that produce what they save.
LAZY = {
    "hot_cells": lambda spark, d: hc.hot_cells(read_points(spark, f"{d}/trips.parquet")),
    "hot_zones": lambda spark, d: hz.hot_zones(read_points(spark, f"{d}/trips.parquet"),
                                               read_zones(spark, f"{d}/zones.parquet")),
}


def _job(spark, folder, name):
    return LAZY[name](spark, folder) if name in LAZY else getattr(jobs, name)(spark, folder)


def _plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_hot_cells_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(_job(spark, sf0001, "hot_cells"))
    assert "ReadSchema: struct<start_lat:double,start_lon:double>" in plan
    assert "PushedFilters: [IsNotNull(start_lat), IsNotNull(start_lon)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_full_grid_scores_use_no_window(spark, sf0001):
    # An unpartitioned window would pull every cell into one task.
    assert "Window" not in _plan(jobs.gi_star(spark, sf0001))


def test_dev_month_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.hot_cells_dev_month(spark, sf0001))
    assert "EqualTo(file_month,2009-01)" in plan


def test_zone_join_is_an_equi_join(spark, sf0001):
    plan = _plan(jobs.zone_join(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


@pytest.mark.parametrize("name", ["cell_daily_series", "hot_cell_monthly_change", "trip_quality_report", "unmatched_points",
                                  "zone_flows"])
def test_trips_are_scanned_once(spark, sf0001, name):
    # The executed plan: shared stages show up there as reused exchanges.
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    plan = _plan(df, "simple")
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "trips.parquet" in line for line in final.splitlines()) == 1


def test_study_area_bounds_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.bbox_filter(spark, sf0001))
    for bound in ("GreaterThanOrEqual(start_lat,", "LessThanOrEqual(start_lat,",
                  "GreaterThanOrEqual(start_lon,", "LessThanOrEqual(start_lon,"):
        assert bound in plan


@pytest.mark.parametrize("name", ["cell_counts", "hot_cells", "zone_counts", "hot_zones", "hot_cells_by_vendor",
                                  "zone_daily_counts", "cell_daily_series", "hot_cells_monthly"])
def test_points_are_counted_before_the_first_shuffle(spark, sf0001, name):
    # A cell or zone holding a third of all points must be pre-counted in every task,
    # so the first exchange above the trips scan sits on a partial aggregate.
    lines = _plan(_job(spark, sf0001, name), "simple").splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "trips.parquet" in line]
    assert scans
    for i in scans:
        above = lines[:i]
        exchange = max(j for j, line in enumerate(above) if "Exchange" in line)
        between = lines[exchange + 1:i]
        assert any("partial_" in line for line in between), f"{name}: rows shuffled before counting"


@pytest.mark.parametrize("name", ["hot_zones", "unmatched_points"])
def test_zone_join_without_broadcast_gives_the_same_rows(spark, sf001, name):
    # A zone file too large to broadcast is joined by shuffle; the result must not change
    # (sums may run in another order, so floats agree to the usual tolerance).
    want = normalized(_job(spark, sf001, name).collect())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = _job(spark, sf001, name)
        assert "BroadcastHashJoin" not in _plan(df)
        assert "SortMergeJoin" in _plan(df)
        assert close(normalized(df.collect()), want)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
