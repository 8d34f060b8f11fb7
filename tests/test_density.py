"""Density clusters against a comparison of all pairs of positions."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from gridstat.operators.density import density_clusters
from gridstat.plans import jobs


def _all_pairs(rows, reach=0.25, share=0.002):
    on_earth = [(a + 0.0, b + 0.0) for a, b in rows if a is not None and b is not None and -90 <= a <= 90 and -180 <= b <= 180]
    counted = Counter(on_earth)
    places = sorted(counted)
    if not places:
        return []
    lat, lon = np.radians(np.array(places)).T
    weight = np.array([counted[p] for p in places])

    def near(i):
        half = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(half))) <= reach

    core = np.array([weight[near(i)].sum() >= share * len(on_earth) for i in range(len(places))])
    cluster = {}
    for i in np.flatnonzero(core):
        if i in cluster:
            continue
        waiting = [i]
        cluster[i] = i
        while waiting:
            for j in np.flatnonzero(near(waiting.pop()) & core):
                if j not in cluster:
                    cluster[j] = i
                    waiting.append(j)
    for i in np.flatnonzero(~core):
        reached = [cluster[j] for j in np.flatnonzero(near(i) & core)]
        if reached:
            cluster[i] = min(reached)
    return sorted((*places[i], int(weight[i]), bool(core[i]), *places[c]) for i, c in cluster.items())


def _made(seed):
    """Made-up positions: blobs, a bent line, two blobs that nearly touch, repeats, a pole and the date line."""
    rng = np.random.default_rng(seed)
    blob = [rng.normal((40.7, -74.0), 0.002, (150, 2)), rng.normal((40.7, -73.9935), 0.0008, (80, 2)),
            np.column_stack([40.75 + 0.01 * np.sin(np.linspace(0, 3, 150)), np.linspace(-74, -73.96, 150)]),
            np.column_stack([rng.uniform(-10, 10, 40) * 1e-4, rng.choice([-1, 1], 40) * (180 - rng.uniform(0, 1e-3, 40))]),
            np.column_stack([90 - rng.uniform(0, 1e-3, 40), rng.uniform(-180, 180, 40)]),
            rng.uniform((40.6, -74.1), (40.8, -73.9), (150, 2))]
    rows = [tuple(map(float, r)) for r in np.concatenate(blob).round(4)]
    return rows + rows[:60] + [(0.0, 0.0)] * 30 + [(-0.0, 0.0), (None, 1.0), (float("nan"), 2.0), (-73.9, 407.0), (float("inf"), 0.0)]


@pytest.mark.parametrize("share", [0.01, 0.03])
def test_made_positions(spark, share):
    rows = _made(int(share * 1000))
    points = spark.createDataFrame(rows, "start_lat double, start_lon double").repartition(5)
    got = sorted(tuple(r) for r in density_clusters(points, share=share).collect())
    want = _all_pairs(rows, share=share)
    assert len({r[4:] for r in want}) > 1 and not all(r[3] for r in want)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pickups(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    rows = [tuple(r) for r in jobs.scan_points(spark, path).select("start_lat", "start_lon").collect()]
    assert sorted(tuple(r) for r in jobs.pickup_density_clusters(spark, path).collect()) == _all_pairs(rows)


def test_dense_ground_is_not_kept_as_pairs(spark):
    # Made-up positions, all with about as many others within reach as a core position needs.
    rng = np.random.default_rng(3)
    rows = rng.uniform((40.70, -74.00), (40.73, -73.96), (30_000, 2)).round(6).tolist()
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def kept():
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = kept()
    points = spark.createDataFrame(rows, "start_lat double, start_lon double").repartition(5)
    assert density_clusters(points, share=0.0175).where("is_core").count() > 1000
    assert kept() - before < 1000 * len(rows)
