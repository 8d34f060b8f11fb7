"""Sketch estimates, regions, permutation p-values and cluster centres.

These jobs have no reference SQL here, so each is checked against an exact
brute-force computation or a known answer built by the test.
"""

from __future__ import annotations

import math
import random

import pytest

from gridstat.operators.approx import approx_count_quantiles, approx_distinct_cells, approx_heavy_cells
from gridstat.operators.clustering import cluster_centres
from gridstat.operators.grid import assign_cells, count_cells
from gridstat.operators.regions import connected_components, smallest_labels
from gridstat.plans import jobs


@pytest.fixture(scope="module")
def cells_sf(spark, sf001):
    t = spark.read.parquet(f"{sf001}/trips.parquet").select("start_lat", "start_lon")
    return assign_cells(t)


def test_occupied_cells_within_five_percent(cells_sf):
    exact = cells_sf.select("cell_lat", "cell_lon").distinct().count()
    est = approx_distinct_cells(cells_sf).first()["cells"]
    assert abs(est - exact) <= 0.05 * exact


def test_count_quantiles_within_rank_error(cells_sf):
    counts = sorted(r["count"] for r in count_cells(cells_sf).collect())
    n = len(counts)
    got = {r["p"]: r["count_at_p"] for r in approx_count_quantiles(count_cells(cells_sf)).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, value in got.items():
        target = math.ceil(p * n)
        slack = math.ceil(0.01 * n)
        allowed = {counts[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert value in allowed


def test_heavy_cells_hold_every_heavy_and_no_light_cell(cells_sf):
    exact = {(r["cell_lat"], r["cell_lon"]): r["count"] for r in count_cells(cells_sf).collect()}
    n = sum(exact.values())
    got = {(r["cell_lat"], r["cell_lon"]): r["est_count"] for r in approx_heavy_cells(cells_sf).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def _components(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (a, b) in cells:
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                o = (a + dy, b + dx)
                if o in parent:
                    ra, rb = find((a, b)), find(o)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: min(members) for members in groups.values() for c in members}


def test_regions_match_union_find(spark):
    rng = random.Random(21)
    cells = {(rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(260)}
    # A long diagonal snake needs many rounds of plain label propagation.
    cells |= {(40 + i, 40 + i) for i in range(60)}
    df = spark.createDataFrame([(a, b) for a, b in cells], "cell_lat int, cell_lon int")
    got = {(r["cell_lat"], r["cell_lon"]): (r["region_lat"], r["region_lon"])
           for r in connected_components(df).collect()}
    assert got == _components(cells)


def test_regions_settle_on_a_long_serpentine(spark):
    # Rows two apart joined at alternate ends: one region about 250 cells long.
    cells = {(2 * r, c) for r in range(8) for c in range(30)}
    cells |= {(2 * r + 1, 29 if r % 2 == 0 else 0) for r in range(7)}
    df = spark.createDataFrame([(a, b) for a, b in cells], "cell_lat int, cell_lon int")
    got = {(r["cell_lat"], r["cell_lon"]): (r["region_lat"], r["region_lon"])
           for r in connected_components(df).collect()}
    assert got == _components(cells)
    assert set(got.values()) == {(0, 0)}
    with pytest.raises(RuntimeError):
        connected_components(df, max_rounds=1)


def test_a_wide_region_takes_few_rounds(spark):
    names = random.Random(4).sample(range(-10 ** 15, 10 ** 15), 901)
    at = {divmod(i, 30): name for i, name in enumerate(names[:900])}
    links = [(at[y, x], at[o]) for y, x in at for o in ((y, x + 1), (y + 1, x), (y, x - 1), (y - 1, x)) if o in at]
    labels = spark.createDataFrame([(v, min([v, *(b for a, b in links if a == v)])) for v in names], "v long, label long")
    got = dict(map(tuple, smallest_labels(labels, spark.createDataFrame(links, "src long, dst long"), max_rounds=7).collect()))
    assert got == {**dict.fromkeys(names[:900], min(names[:900])), names[900]: names[900]}


def test_cluster_centres_find_planted_clusters(spark):
    # Made-up pickups around three points inside the study area.
    rng = random.Random(9)
    truth = [(40.75, -73.98), (40.64, -73.78), (40.77, -73.87)]
    pts = [(t[0] + rng.gauss(0, 0.003), t[1] + rng.gauss(0, 0.003)) for t in truth for _ in range(400)]
    df = spark.createDataFrame(pts, "start_lat double, start_lon double")
    got = cluster_centres(df, k=3).collect()
    assert sorted(r["points"] for r in got) == [400, 400, 400]
    for t in truth:
        assert min(math.hypot(r["center_lat"] - t[0], r["center_lon"] - t[1]) for r in got) < 0.002


def test_sampled_hot_cells_track_full_ones(spark, sf001):
    full = {(r["cell_lat"], r["cell_lon"]) for r in jobs.hot_cells(spark, sf001).filter("rank <= 10").collect()}
    sampled = jobs.approx_hot_cells_sampled(spark, sf001, fraction=0.5).collect()
    assert len(sampled) == 50
    top = {(r["cell_lat"], r["cell_lon"]) for r in sampled if r["rank"] <= 20}
    assert len(full & top) >= 7


def test_bounds_of_a_small_sample_hold_the_full_scores(spark, sf001):
    full = {(r["cell_lat"], r["cell_lon"]): r["g_score"] for r in jobs.gi_star(spark, sf001).collect()}
    best = {(r["cell_lat"], r["cell_lon"]) for r in jobs.hot_cells(spark, sf001).collect()}
    sampled = {(r["cell_lat"], r["cell_lon"]): r for r in jobs.approx_hot_cells_sampled(spark, sf001).collect()}
    assert len(best & sampled.keys()) >= 42
    known = [cell for cell in sampled if cell in full]
    held = [cell for cell in known if sampled[cell]["g_low"] <= full[cell] <= sampled[cell]["g_high"]]
    assert len(held) >= 0.9 * len(known)
