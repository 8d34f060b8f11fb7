"""Surges against a plain search of all windows, and the random tables' totals."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstat.operators import surges as s
from gridstat.operators.grid import assign_cells
from gridstat.sources.trips import read_points

FIRST = datetime.date(2009, 3, 30)


def _all_windows(cells):
    """Best window per day of ``{(lat, lon, day): count}``, trying every square and period."""
    total, per_day, best = sum(cells.values()), Counter(), {}
    for (_, _, day), n in cells.items():
        per_day[day] += n
    for side in range(1, 6):
        squares = {}
        for (y, x, day), n in cells.items():
            for a in range(side):
                for b in range(side):
                    squares.setdefault((y - a, x - b), Counter())[day] += n
        for (y, x), by_day in squares.items():
            for day in {d - i for d in by_day for i in range(3)} & per_day.keys():
                for days in (1, 2, 3):
                    c = sum(by_day[day + i] for i in range(days))
                    e = sum(by_day.values()) * sum(per_day[day + i] for i in range(days)) / total
                    if c >= 10 and c > e:
                        llr = c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if c < total else 0)
                        row = (-round(llr, 6), days, side, y, x, c, e)
                        best[day] = min(best.get(day, row), row)
    return best


def test_best_windows(spark):
    rng = random.Random(5)
    cells = Counter((rng.choice([4061, 4063, 4064, 4067, 4095, 4096]), rng.choice([-7392, -7393, -7391, -7389, 3]), rng.choice([0, 1, 2, 3, 7, 8]))
                    for _ in range(900))
    cells[(4064, -7391, 2)] += 60
    rows = [((y + 0.5) / 100, (x + (0.5 if x > 0 else -0.5)) / 100, datetime.datetime.combine(FIRST + datetime.timedelta(d), datetime.time(13)))
            for (y, x, d), n in cells.items() for _ in range(n)]
    rows += [(None, 1.0, rows[0][2]), (float("nan"), 1.0, rows[0][2]), (40.0, -73.0, None)]
    points = spark.createDataFrame(rows, "start_lat double, start_lon double, pickup_ts timestamp_ntz")
    got = {(r["first_date"] - FIRST).days: r for r in s.surges(points, tables=19).collect()}
    want = _all_windows(cells)
    assert got.keys() == want.keys() and len(want) == 6
    for day, (llr, days, side, y, x, c, e) in want.items():
        assert tuple(got[day])[1:6] == (days, side, y, x, c)
        assert got[day]["expected"] == pytest.approx(e) and got[day]["llr"] == pytest.approx(-llr, abs=2e-6)
    assert got[2]["p_value"] == 0.05 and max(r["p_value"] for r in got.values()) > 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pickups(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    trips = read_points(spark, os.path.join(path, "trips.parquet"))
    cells = {(r["cell_lat"], r["cell_lon"], (r["date"] - FIRST).days): r["count"]
             for r in assign_cells(trips).groupBy("cell_lat", "cell_lon", F.to_date("pickup_ts").alias("date")).count().collect()}
    got = {(r["first_date"] - FIRST).days: tuple(r)[1:6] for r in s.surges(trips, tables=1).collect()}
    assert got == {day: w[1:6] for day, w in _all_windows(cells).items()}


def test_random_tables_keep_totals(spark):
    totals = {(y, x): 1 + (7 * y + x) % 50 for y in (-40, 0, 31, 32) for x in range(-3, 4)}
    per_day = np.array([300, 0, 5, sum(totals.values()) - 305, 0, 0])
    cells = spark.createDataFrame([(*c, n) for c, n in totals.items()], "cell_lat int, cell_lon int, total long")
    rows = s._random_tables(cells, per_day, 3, 1).collect()
    assert len(rows) == 3 * len(totals) and all(sum(r["points"]) == totals[r["cell_lat"], r["cell_lon"]] for r in rows)
    for run in (1, 2, 3):
        days = Counter()
        for r in rows:
            if r["run"] == run:
                days.update(dict(zip(r["days"], r["points"])))
        assert [days[i] for i in range(6)] == per_day.tolist()


def test_random_tables_leave_out_tiles_that_are_not_scanned(spark):
    # Cell 32 lies in the next tile, which the scan of tile 0 reaches into; the others lie far off.
    totals = {(3, 3): 40, (32, 5): 4, (-9000, 2): 1, (500, 500): 3, (64, 0): 2}
    cells = spark.createDataFrame([(*c, n) for c, n in totals.items()], "cell_lat int, cell_lon int, total long")
    per_day = np.array([20, 0, 25, 5, 0, 0])
    scanned = spark.createDataFrame([(0, 0)], "tile_lat long, tile_lon long")

    def series(*more):
        return {tuple(r)[:3]: (r["days"], r["points"]) for r in s._random_tables(cells, per_day, 4, 1, *more).collect()}

    some, every = series(scanned), series()
    assert {c[1:] for c in some} == {(3, 3), (32, 5)} and len(every) == 4 * len(totals)
    assert some == {c: every[c] for c in some}


@pytest.mark.parametrize("size", [0, 3, 50_000, 4 * 10 ** 9, 10 ** 10 + 7])
def test_deal_from_many(size):
    left = np.array([6 * 10 ** 9, 0, 5, 4 * 10 ** 9, 2])
    drawn = [s.deal(np.random.default_rng(i), left, size) for i in range(400)]
    assert all(d.sum() == size and (d >= 0).all() and (d <= left).all() for d in drawn)
    assert np.mean([d[0] for d in drawn]) == pytest.approx(0.6 * size, rel=0.01, abs=0.2)


@pytest.mark.parametrize("mean", [0.02, 1, 40])
def test_highest_ratio_equals_the_full_scan(mean):
    rng = np.random.default_rng(int(mean * 100))
    cube = rng.poisson(mean * rng.gamma(0.5, 2, (1, 12, 12)), (20, 12, 12))
    cube[[4, 18, 19]] = 0
    cube[7, 3:5, 6] += 12
    per_day = cube.sum((1, 2)) * 3
    best = s.scan(cube, per_day, 5, 3, 10)["llr"].max()
    assert best > 0 and s.highest_ratio(cube, per_day, 5, 3, 10) == pytest.approx(best, abs=1.1e-6)


def test_highest_ratio_of_days_that_are_small_by_themselves():
    # No day of the only window with ten points has more than four.
    cube = np.zeros((12, 7, 7), "int64")
    cube[4:7, 2, 2] = 4, 3, 3
    per_day = np.full(12, 20)
    best = s.scan(cube, per_day, 5, 3, 10)["llr"].max()
    assert best > 0 and s.highest_ratio(cube, per_day, 5, 3, 10) == best
    assert s.highest_ratio(cube, per_day, 5, 3, 11) == -np.inf
