"""Grid cells, neighbourhoods and G* on small hand-made inputs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from gridstat.functions.cells import cell_index, is_valid_position
from gridstat.functions.stats import getis_ord_score
from gridstat.operators.getis_ord import getis_ord_weighted, gi_star
from gridstat.operators.grid import assign_cells, count_cells, retain_cells
from gridstat.operators.neighbours import grid_weights, kernel_offsets, neighbourhood
from gridstat.plans.hot_cells import hot_cells

# Counts of a 4 x 4 grid; row r is cell_lat r + 1, column c is cell_lon c + 1.
GRID = [
    [10, 10, 10, 10],
    [10, 50, 40, 10],
    [10, 30, 20, 10],
    [10, 10, 10, 10],
]


@pytest.fixture()
def grid4(spark):
    rows = [(r + 1, c + 1, GRID[r][c]) for r in range(4) for c in range(4)]
    return spark.createDataFrame(rows, "cell_lat int, cell_lon int, count bigint")


def _by_cell(df):
    return {(r["cell_lat"], r["cell_lon"]): r for r in df.collect()}


def test_queen_scores_on_grid(grid4):
    got = _by_cell(gi_star(grid4))
    expected = {(1, 1): (4, 80, 0.688247), (1, 2): (6, 130, 1.333772),
                (2, 2): (9, 190, 1.752192), (4, 4): (4, 50, -0.688247)}
    for cell, (w, lag, score) in expected.items():
        r = got[cell]
        assert r["sum_weights"] == w and r["weighted_sum"] == lag
        assert r["g_score"] == pytest.approx(score, abs=1e-6)
    assert got[(1, 1)]["n"] == 16
    assert got[(1, 1)]["mean"] == pytest.approx(16.25)
    assert got[(1, 1)]["std"] == pytest.approx(12.183493, abs=1e-6)


def test_rook_without_self_scores_on_grid(grid4):
    got = _by_cell(gi_star(grid4, kernel="rook", include_self=False))
    expected = {(1, 1): (2, 20, -0.750939), (1, 2): (3, 70, 1.081684),
                (2, 2): (4, 90, 1.147079), (4, 4): (2, 20, -0.750939)}
    for cell, (w, lag, score) in expected.items():
        r = got[cell]
        assert r["sum_weights"] == w and r["weighted_sum"] == lag
        assert r["g_score"] == pytest.approx(score, abs=1e-6)


def test_published_rook_scores_from_their_moments(spark):
    # Moments fitted to a published top-50 file; the neighbour sums of three
    # of its cells give back their published scores.
    n, mean, std = 1262, 14081804 / 1262, 67243.00283213715
    cases = [(599072 + 697221 + 518012 + 870226, 19.65292634821145),
             (870226 + 124453 + 697221 + 583538, 16.607401297064627),
             (124453 + 150146 + 106679 + 55846, 2.921927972236456)]
    df = spark.createDataFrame([(float(lag), want) for lag, want in cases], "l double, want double")
    got = df.select(getis_ord_score("l", F.lit(4.0), F.lit(4.0), F.lit(n), F.lit(mean), F.lit(std))
                    .alias("g"), "want").collect()
    for r in got:
        assert r["g"] == pytest.approx(r["want"], abs=1e-9)


def test_cell_index_edge_cases(spark):
    df = spark.createDataFrame([(-73.989,), (-0.009,), (0.009,), (40.66,), (40.75,)], "x double")
    got = df.select(cell_index("x").alias("t"), cell_index("x", rounding="floor").alias("f")).collect()
    assert [r["t"] for r in got] == [-7398, 0, 0, 4065, 4075]
    assert [r["f"] for r in got] == [-7399, -1, 0, 4065, 4075]


def test_unusable_positions_are_dropped_without_error(spark):
    rows = [(None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (1.0, float("-inf")),
            (40.7, -73.9), (0.0, 0.0), (4075.31, -7398.2), (1e300, 1.0)]
    df = spark.createDataFrame(rows, "start_lat double, start_lon double")
    assert df.filter(is_valid_position("start_lat", "start_lon")).count() == 4
    cells = assign_cells(df).select("cell_lat", "cell_lon").collect()
    # 1e300 / 0.01 does not fit an integer cell index, so it has no cell.
    assert sorted((r[0], r[1]) for r in cells) == [(0, 0), (4070, -7390), (407531, -739820)]


def test_min_support_is_inclusive(spark):
    rows = [(1.0, 1.0)] * 9 + [(2.0, 2.0)] * 10
    df = spark.createDataFrame(rows, "start_lat double, start_lon double")
    kept = retain_cells(count_cells(assign_cells(df))).collect()
    assert [(r["cell_lat"], r["count"]) for r in kept] == [(200, 10)]


def test_degenerate_grids_score_zero(spark):
    one = spark.createDataFrame([(1, 1, 25)], "cell_lat int, cell_lon int, count bigint")
    assert [r["g_score"] for r in gi_star(one).collect()] == [0.0]
    flat = spark.createDataFrame([(i, 0, 12) for i in range(5)], "cell_lat int, cell_lon int, count bigint")
    assert {r["g_score"] for r in gi_star(flat).collect()} == {0.0}
    # An isolated cell under the rook kernel without self has no neighbours.
    apart = spark.createDataFrame([(0, 0, 10), (5, 5, 30), (5, 6, 20)], "cell_lat int, cell_lon int, count bigint")
    got = _by_cell(gi_star(apart, kernel="rook", include_self=False))
    assert got[(0, 0)]["g_score"] == 0.0 and got[(0, 0)]["n_neighbors"] == 0


def test_kernel_offsets():
    assert len(kernel_offsets("queen", 1)) == 9
    assert len(kernel_offsets("queen", 2)) == 25
    rook = kernel_offsets("rook", 1, include_self=False)
    assert sorted((dy, dx) for dy, dx, w in rook if w) == [(-1, 0), (0, -1), (0, 1), (1, 0)]
    assert (0, 0, 0.0) in rook


def _brute_force(cells, radius, rook=False, include_self=True):
    counts = {(a, b): c for a, b, c in cells}
    vals = list(counts.values())
    n = len(vals)
    mean = sum(vals) / n
    std = math.sqrt(sum((v - mean) ** 2 for v in vals) / n)
    out = {}
    for (a, b) in counts:
        lag = w = 0
        for (x, y), c in counts.items():
            dy, dx = x - a, y - b
            near = (abs(dy) + abs(dx) == 1) if rook else (abs(dy) <= radius and abs(dx) <= radius)
            if (dy, dx) == (0, 0):
                near = include_self
            if near:
                lag += c
                w += 1
        rad = (n * w - w * w) / (n - 1) if n > 1 else 0
        out[(a, b)] = ((lag - mean * w) / (std * math.sqrt(rad))) if n >= 2 and std > 0 and rad > 0 else 0.0
    return out


@pytest.mark.parametrize("radius,rook,include_self", [(1, False, True), (2, False, True), (1, True, False)])
def test_scores_match_brute_force(spark, radius, rook, include_self):
    rng = random.Random(7)
    cells = {(rng.randint(-6, 6), rng.randint(-6, 6)): rng.randint(10, 500) for _ in range(90)}
    rows = [(a, b, c) for (a, b), c in cells.items()]
    df = spark.createDataFrame(rows, "cell_lat int, cell_lon int, count bigint").repartition(5)
    got = _by_cell(gi_star(df, "rook" if rook else "queen", radius, include_self))
    want = _brute_force(rows, radius, rook, include_self)
    assert set(got) == set(want)
    for cell, score in want.items():
        assert got[cell]["g_score"] == pytest.approx(score, abs=1e-9)


def test_weighted_form_over_grid_edges_equals_grid_score(spark, grid4):
    edges = grid_weights(grid4)
    values = grid4.select(F.struct("cell_lat", "cell_lon").alias("id"), F.col("count").alias("value"))
    w = edges.select(F.struct(F.col("src_lat").alias("cell_lat"), F.col("src_lon").alias("cell_lon")).alias("src"),
                     F.struct(F.col("dst_lat").alias("cell_lat"), F.col("dst_lon").alias("cell_lon")).alias("dst"),
                     "w")
    weighted = {(r["id"]["cell_lat"], r["id"]["cell_lon"]): r["g_score"]
                for r in getis_ord_weighted(values, w).collect()}
    grid = {k: r["g_score"] for k, r in _by_cell(gi_star(grid4)).items()}
    for cell, score in grid.items():
        assert weighted[cell] == pytest.approx(score, abs=1e-9)


def test_scores_do_not_depend_on_row_order_or_partitioning(spark):
    rng = random.Random(3)
    pts = [(40.70 + rng.random() * 0.05, -74.0 + rng.random() * 0.05) for _ in range(3000)]
    a = spark.createDataFrame(pts, "start_lat double, start_lon double")
    b = spark.createDataFrame(list(reversed(pts)), "start_lat double, start_lon double").repartition(7)
    ra = [tuple(r) for r in hot_cells(a).orderBy("rank").collect()]
    rb = [tuple(r) for r in hot_cells(b).orderBy("rank").collect()]
    assert [r[:3] for r in ra] == [r[:3] for r in rb]
    for x, y in zip(ra, rb):
        assert x[3] == pytest.approx(y[3], abs=1e-9)


def test_neighbourhood_keeps_isolated_cells_and_invents_none(spark):
    df = spark.createDataFrame([(0, 0, 10), (9, 9, 11)], "cell_lat int, cell_lon int, count bigint")
    got = neighbourhood(df).collect()
    assert sorted((r["cell_lat"], r["cell_lon"], r["n_neighbors"]) for r in got) == [(0, 0, 1), (9, 9, 1)]


def test_scaling_counts_keeps_scores(spark, grid4):
    scaled = grid4.withColumn("count", F.col("count") * 7)
    a = {k: r["g_score"] for k, r in _by_cell(gi_star(grid4)).items()}
    b = {k: r["g_score"] for k, r in _by_cell(gi_star(scaled)).items()}
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-9)
