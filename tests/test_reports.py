"""Report tables and text against plain-Python versions of the same rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from gridstat.operators.reports import heatmap_bins, histogram, summarize_cells, summary_lines, zone_report
from gridstat.plans import jobs
from gridstat.plans.hot_zones import zone_layer

CELLS_DDL = "cell_lat int, cell_lon int, count bigint, g_score double, rank int"


def half_up(x: float, places: int) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def text(x, places, separators=True):
    if x is None:
        return None
    d = half_up(float(x), places)
    s = f"{d:,.{places}f}" if separators else f"{d:.{places}f}"
    return "-" + s if x < 0 and d == 0 and not s.startswith("-") else s


def test_summary_lines_follow_the_rules(spark):
    rows = [(1, 1, 1234567, 19.645, 1), (1, 2, 10, -0.495, 2), (2, 2, 1001, 2.675, 3), (3, 3, 2, 0.125, 4)]
    cells = spark.createDataFrame(rows, CELLS_DDL)
    got = {r["metric"]: r["value"] for r in summary_lines(summarize_cells(cells)).collect()}
    counts = [r[2] for r in rows]
    scores = [r[3] for r in rows]
    want = {
        "hotspots": "4", "total_pickups": text(sum(counts), 0),
        "g_min": text(min(scores), 2, False), "g_max": text(max(scores), 2, False),
        "g_mean": text(sum(scores) / 4, 2, False),
        "count_min": text(min(counts), 0), "count_max": text(max(counts), 0),
        "count_mean": text(sum(counts) / 4, 0),
    }
    assert got == want
    assert got["g_max"] == "19.65" and got["g_min"] == "-0.50" and got["total_pickups"] == "1,235,580"


def test_summary_of_nothing(spark):
    empty = spark.createDataFrame([], CELLS_DDL)
    got = {r["metric"]: r["value"] for r in summary_lines(summarize_cells(empty)).collect()}
    assert got["hotspots"] == "0" and got["total_pickups"] == "0"
    assert all(got[m] is None for m in ("g_min", "g_max", "g_mean", "count_min", "count_max", "count_mean"))


def test_zone_report_text(spark):
    rows = [(1, " Old Town ", 3, 123456, 41152.0, 2.005, 1), (2, "Pier, \"North\"", 0, 7, None, None, 2),
            (3, "Ærø", 5, 10, 2.25, -0.004, 3), (4, "x", 1, 1, 1.0, 0.0, 6)]
    ranked = spark.createDataFrame(rows, "zone_id bigint, zone_name string, area int, count bigint, "
                                         "density double, z_score double, rank int")
    got = sorted(tuple(r) for r in zone_report(ranked, 5).collect())
    want = sorted((r[6], r[1], text(r[3], 0), text(r[4], 1), text(r[5], 2, False)) for r in rows if r[6] <= 5)
    assert got == want


def test_histogram_bins_are_half_open_and_anchored_at_zero(spark):
    df = spark.createDataFrame([(0.0,), (0.49,), (0.5,), (-0.01,), (-0.5,), (1.96,), (None,)], "g double")
    got = sorted(tuple(r) for r in histogram(df, "g", 0.5).collect())
    assert got == [(-1, -0.5, 0.0, 2), (0, 0.0, 0.5, 2), (1, 0.5, 1.0, 1), (3, 1.5, 2.0, 1)]


def test_heatmap_bins(spark):
    cells = spark.createDataFrame([(4075, -7398, 5, 1.5, 1), (4079, -7391, 5, 2.0, 2), (4080, -7398, 5, 1.0, 3)],
                                  CELLS_DDL)
    got = sorted(tuple(r) for r in heatmap_bins(cells).collect())
    assert got == [(407, -740, 2, 3.5), (408, -740, 1, 1.0)]


def test_zone_layer_flags_and_labels(spark):
    zones = spark.createDataFrame(
        [(1, "a", 0.0, 1.0, 0.0, 1.0, 1), (1, "a", 2.0, 3.0, 2.0, 3.0, 1), (2, "b", 0.0, 1.0, 5.0, 6.0, 2)],
        "zone_id bigint, zone_name string, min_lat double, max_lat double, min_lon double, max_lon double, area int")
    scored = spark.createDataFrame([(1, "a", 1, 1.96), (2, "b", 2, 2.3456)],
                                   "zone_id bigint, zone_name string, area int, z_score double")
    got = sorted((r["zone_id"], r["min_lat"], r["is_hot"], r["label"]) for r in zone_layer(scored, zones).collect())
    assert got == [(1, 0.0, False, "Zone 1: Z-score = 1.96"), (1, 2.0, False, "Zone 1: Z-score = 1.96"),
                   (2, 0.0, True, "Zone 2: Z-score = 2.35")]


@pytest.mark.parametrize("name", ["summary_report", "zone_report"])
def test_report_jobs_match_python_formatting(spark, sf001, name):
    if name == "summary_report":
        cells = jobs.hot_cells(spark, sf001).collect()
        got = {r["metric"]: r["value"] for r in jobs.summary_report(spark, sf001).collect()}
        assert got["hotspots"] == str(len(cells))
        assert got["total_pickups"] == text(sum(c["count"] for c in cells), 0)
        assert got["g_max"] == text(max(c["g_score"] for c in cells), 2, False)
    else:
        top = sorted(jobs.top_zones(spark, sf001).collect(), key=lambda r: r["rank"])
        got = sorted(jobs.zone_report(spark, sf001).collect(), key=lambda r: r["rank"])
        assert [r["zone_name"] for r in got] == [r["zone_name"] for r in top]
        assert [r["pickups"] for r in got] == [text(r["count"], 0) for r in top]
        assert [r["density"] for r in got] == [text(r["density"], 1) for r in top]
        assert [r["z_score"] for r in got] == [text(r["z_score"], 2, False) for r in top]
