"""Corrected p-values, the adaptive grid and row numbers against plain single-machine versions."""

from __future__ import annotations

import math
import random

import pytest

from gridstat.functions.stats import two_sided_p
from gridstat.operators.adaptive_grid import adaptive_leaves, score_leaves
from gridstat.operators.autocorrelation import morans_i_by_radius
from gridstat.operators.ranking import number_rows
from gridstat.operators.significance import false_discovery_rates
from gridstat.plans import jobs


def _rates(p_values):
    n = len(p_values)
    steps = [(p, n * p / sum(x <= p for x in p_values)) for p in set(p_values)]
    return {p: min(rate for q, rate in steps if q >= p) for p in p_values}


def test_two_sided_p(spark):
    scores = [0.0, -0.0, 1e-9, 0.5, -1.96, 4.2, 4.25, -6.0, 12.0, 37.0, 60.0]
    got = spark.createDataFrame([(s,) for s in scores], "g double").select("g", two_sided_p("g").alias("p")).collect()
    for g, p in got:
        assert p == pytest.approx(math.erfc(abs(g) / math.sqrt(2)), rel=1e-10, abs=1e-300)


@pytest.mark.parametrize("partitions", [1, 7])
def test_false_discovery_rates(spark, partitions):
    rng = random.Random(partitions)
    p_values = [rng.choice([rng.random() ** 6, rng.randrange(20) / 20]) for _ in range(700)]
    tests = spark.createDataFrame([(i, p) for i, p in enumerate(p_values)] + [(-1, None)], "i int, p double").repartition(partitions)
    got = {r["i"]: r["q_value"] for r in false_discovery_rates(tests).collect()}
    want = _rates(p_values)
    assert got.pop(-1) is None and len(got) == len(p_values)
    assert all(got[i] == pytest.approx(want[p], rel=1e-12) for i, p in enumerate(p_values))
    assert false_discovery_rates(tests.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_cold_spots(spark, data_root, folder):
    rows = jobs.hot_cold_spots(spark, f"{data_root}/{folder}").collect()
    p_values = [math.erfc(abs(r["g_score"]) / math.sqrt(2)) for r in rows]
    want = _rates(p_values)
    for r, p in zip(rows, p_values):
        assert r["q_value"] == pytest.approx(want[p] if want[p] >= 1e-12 else 0.0, rel=1e-9)
        assert r["spot"] == ("none" if want[p] >= 0.05 else "hot" if r["g_score"] > 0 else "cold")
    assert len(rows) == jobs.cell_min_support(spark, f"{data_root}/{folder}").count()


def test_number_rows(spark):
    rows = [(i * 7919 % 1000 // 3, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = number_rows(df, [df["a"].desc(), df["b"].asc()], "n").collect()
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["n"])] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r["n"] for r in found) == list(range(1, 1001))
    assert number_rows(df.limit(0), [df["a"]], "n").count() == 0


def test_adaptive_leaves_cover_all_points_once(spark):
    rng = random.Random(8)
    points = [(40.7 + rng.gauss(0, 10 ** -rng.randrange(1, 4)), rng.gauss(0, 0.05)) for _ in range(5000)] + [(None, 1.0), (0.0, 0.0)]
    points = spark.createDataFrame(points, "start_lat double, start_lon double")
    leaves = score_leaves(adaptive_leaves(points, most=20)).collect()
    assert sum(r["count"] for r in leaves) == 5001 and len({r["level"] for r in leaves}) > 3
    boxes = [(r["cell_lat"] * 0.08 / 2 ** r["level"], r["cell_lon"] * 0.08 / 2 ** r["level"], 0.08 / 2 ** r["level"]) for r in leaves]
    for lat, lon in [(r[0], r[1]) for r in points.collect() if r[0] is not None][::50]:
        assert sum(s <= lat < s + side and w <= lon < w + side for s, w, side in boxes) == 1
    assert all((r["g_score"] is None) == (r["count"] < 10) for r in leaves)


def test_radii_without_neighbours(spark):
    cells = spark.createDataFrame([(0, 0, 12), (40, 40, 30)], "cell_lat int, cell_lon int, count long")
    for some in (cells, cells.limit(1), cells.limit(0)):
        rows = morans_i_by_radius(some).collect()
        assert sorted(r["radius"] for r in rows) == list(range(1, 11))
        assert {(r["pairs"], r["morans_i"], r["z_score"], r["is_best"]) for r in rows} == {(0, None, None, False)}
