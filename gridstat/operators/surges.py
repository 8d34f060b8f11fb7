"""Surges: the place and period that hold far more points than both lead one to expect.

Every square of cells is looked at over every short period (a space-time scan statistic).
Points are first counted per cell and day; the grid is then cut into tiles that reach a few
cells into their neighbours, and each tile is scanned by itself. The work depends on the
ground and the days covered, not on the number of points.

How often chance alone brings such surges is told by random tables in which days are dealt
anew among all points. Cells and days keep their totals, so counts can be dealt instead of
points: first to tiles, then within each tile to its cells.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.operators.grid import assign_cells
from gridstat.plans.workspace import ensure_checkpoint_dir

#: Cells along the side of a tile.
TILE = 32
SERIES = "days array<int>, points array<long>"
FOUND = "day int, days int, side int, cell_lat int, cell_lon int, points long, expected double, llr double"
#: NumPy deals exactly from populations below this size.
EXACT_BELOW = 10 ** 9


def deal(rng: np.random.Generator, left: np.ndarray, size: int) -> np.ndarray:
    """How many of ``size`` points drawn without replacement fall on each day, if ``left`` remain of each.

    From a billion points on, each day's number comes from the binomial or normal
    distribution that is then nearly the same; the numbers still add up to ``size``.
    """
    total = int(left.sum())
    if total < EXACT_BELOW:
        return rng.multivariate_hypergeometric(left, size, method="marginals")
    drawn = np.zeros_like(left)
    for i, here in enumerate(left.tolist()):
        few, many = sorted((here, size))
        if few < total / 1000:
            number = int(rng.binomial(few, many / total))
        else:
            share = here / total
            number = round(rng.normal(size * share, (size * share * (1 - share) * (total - size) / max(total - 1, 1)) ** 0.5))
        drawn[i] = min(max(number, size - (total - here), 0), few)
        size, total = size - int(drawn[i]), total - here
        if not size:
            break
    return drawn


def _deal_all(rng: np.random.Generator, left: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Days and points of each of several draws, one after another, from what the earlier ones leave."""
    series = []
    for size in sizes:
        drawn = deal(rng, left, int(size))
        left = left - drawn
        days = np.flatnonzero(drawn)
        series.append((days.astype("int32"), drawn[days]))
    return series


def _in_tiles(cells: DataFrame, sides: int) -> DataFrame:
    """``cells`` in each tile that scans them: windows reach into the next one, so cells near a tile's lower edges are in both."""
    for axis in ("lat", "lon"):
        at = F.col(f"cell_{axis}")
        cells = cells.withColumn(f"tile_{axis}", F.explode(F.array_distinct(F.array(F.floor(at / TILE), F.floor((at - sides + 1) / TILE)))))
    return cells


def _random_tables(cells: DataFrame, per_day: np.ndarray, tables: int, seed: int, scanned: DataFrame | None = None) -> DataFrame:
    """``run, cell_lat, cell_lon, days, points``: the cells' series with days dealt anew, ``tables`` times.

    With ``scanned``, the tiles that will be scanned, tiles out of their reach get no series.
    """

    def to_tiles(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tile_lat", "tile_lon"])
        rng = np.random.default_rng([seed, int(group["run"].iloc[0])])
        series = _deal_all(rng, per_day, group["total"].tolist())
        dealt = group[["run", "tile_lat", "tile_lon", "cells"]].assign(days=[d for d, _ in series], points=[p for _, p in series])
        return dealt[dealt["cells"].notna()]

    def to_cells(batches):
        for batch in batches:
            for tile in batch.itertuples():
                left = np.zeros_like(per_day)
                left[tile.days] = tile.points
                rng = np.random.default_rng([seed, tile.run, tile.tile_lat + 2 ** 32, tile.tile_lon + 2 ** 32])
                cells = sorted((c["cell_lat"], c["cell_lon"], c["total"]) for c in tile.cells)
                series = _deal_all(rng, left, [total for _, _, total in cells])
                yield pd.DataFrame({"run": tile.run, "cell_lat": [c[0] for c in cells], "cell_lon": [c[1] for c in cells],
                                    "days": [d for d, _ in series], "points": [p for _, p in series]})

    corner = [F.floor(F.col(f"cell_{axis}") / TILE).alias(f"tile_{axis}") for axis in ("lat", "lon")]
    # A tile lists at most TILE x TILE cells.
    tiles = cells.groupBy(*corner).agg(F.sum("total").alias("total"),
                                       F.collect_list(F.struct("cell_lat", "cell_lon", "total")).alias("cells"))
    if scanned is not None:
        reached = scanned.select("tile_lat", "tile_lon")
        for at in ("tile_lat", "tile_lon"):
            reached = reached.withColumn(at, F.explode(F.array(F.col(at), F.col(at) + 1)))
        tiles = tiles.join(reached.distinct().withColumn("reached", F.lit(True)), ["tile_lat", "tile_lon"], "left").select(
            "tile_lat", "tile_lon", "total", F.when(F.col("reached"), F.col("cells")).alias("cells"))
    listed = "run int, tile_lat long, tile_lon long, cells array<struct<cell_lat: int, cell_lon: int, total: long>>, " + SERIES
    runs = tiles.select("*", F.explode(F.sequence(F.lit(1), F.lit(tables))).alias("run"))
    dealt = runs.groupBy("run").applyInPandas(to_tiles, listed)
    spread = dealt.repartition("run", "tile_lat", "tile_lon")
    return spread.mapInPandas(to_cells, f"run int, cell_lat int, cell_lon int, {SERIES}")


def scan(cube: np.ndarray, per_day: np.ndarray, sides: int, longest: int, least: int) -> pd.DataFrame:
    """The best window starting on each day in a block of counts (day, latitude, longitude).

    The block has ``sides - 1`` more rows and columns, and ``longest - 1`` more days, than
    places and days in which a window may start. Cell indexes are counted from the block's.
    """
    days, height, width = (n - more + 1 for n, more in zip(cube.shape, (longest, sides, sides)))
    total = float(per_day.sum())
    corner = np.pad(cube.cumsum(1).cumsum(2), ((0, 0), (1, 0), (1, 0)))
    found = []
    for side in range(1, sides + 1):
        square = (corner[:, side:side + height, side:side + width] - corner[:, :height, side:side + width]
                  - corner[:, side:side + height, :width] + corner[:, :height, :width])
        always = square.sum(0).astype(float)
        count, then = 0, 0.0
        for length in range(1, longest + 1):
            count = count + square[length - 1:length - 1 + days]
            then = then + per_day[length - 1:length - 1 + days]
            day, lat, lon = np.nonzero(count >= least)
            c, e = count[day, lat, lon].astype(float), always[lat, lon] * then[day] / total
            more = np.flatnonzero((c > e) & (per_day[day] > 0))
            if not len(more):
                continue
            day, lat, lon, c, e = day[more], lat[more], lon[more], c[more], e[more]
            rest, rest_expected = np.where(c < total, (total - c, total - e), 1.0)
            llr = (c * np.log(c / e) + np.where(c < total, rest * np.log(rest / rest_expected), 0.0)).round(6)
            # Windows come in order of day and cell, so the first of a day's best is the one to keep.
            starts, sizes = np.unique(day, return_index=True, return_counts=True)[1:]
            best = np.flatnonzero(llr == np.repeat(np.maximum.reduceat(llr, starts), sizes))
            best = best[np.unique(day[best], return_index=True)[1]]
            found.append(pd.DataFrame({"day": day[best], "days": length, "side": side, "cell_lat": lat[best], "cell_lon": lon[best],
                                       "points": c[best].astype("int64"), "expected": e[best], "llr": llr[best]}))
    if not found:
        return pd.DataFrame(columns=["day", "days", "side", "cell_lat", "cell_lon", "points", "expected", "llr"])
    order = ["day", "llr", "days", "side", "cell_lat", "cell_lon"]
    return pd.concat(found).sort_values(order, ascending=[True, False, True, True, True, True]).drop_duplicates("day")


def highest_ratio(cube: np.ndarray, per_day: np.ndarray, sides: int, longest: int, least: int) -> float:
    """The highest ratio that ``scan`` finds in a block, or minus infinity if it finds none.

    No ratio exceeds (c - e)^2 / 2e * (N + e) / (N - e), which takes no logarithms. And in a window
    of several days (c - e)^2 / e is at most the sum of what its days have by themselves. So single
    days are compared first, and ratios worked out only for windows with a day that is unusual enough.
    """
    days, height, width = (n - more + 1 for n, more in zip(cube.shape, (longest, sides, sides)))
    total, best = float(per_day.sum()), -np.inf
    share = per_day / total
    corner = np.pad(cube.astype(float).cumsum(1).cumsum(2), ((0, 0), (1, 0), (1, 0)))

    def highest_around(day: np.ndarray, place: np.ndarray) -> float:
        highest = -np.inf
        for length in range(1, longest + 1):
            for before in range(length):
                whole = (day >= before) & (day - before < days)
                start, at = day[whole] - before, place[whole]
                c = sum(square[start + i, at] for i in range(length))
                e = always[at] * sum(per_day[start + i] for i in range(length)) / total
                counts = (c > e) & (c >= least) & (per_day[start] > 0)
                c, e = c[counts], e[counts]
                rest, rest_expected = np.where(c < total, (total - c, total - e), 1.0)
                llr = (c * np.log(c / e) + np.where(c < total, rest * np.log(rest / rest_expected), 0.0)).round(6)
                highest = max(highest, float(llr.max(initial=-np.inf)))
        return highest

    for side in range(1, sides + 1):
        square = corner[:, side:side + height, side:side + width] - corner[:, :height, side:side + width]
        square -= corner[:, side:side + height, :width]
        square += corner[:, :height, :width]
        square = square.reshape(len(cube), -1)
        if square.max() * longest < least:
            continue
        always = square.sum(0)
        # (c - e) / sqrt(e) of each day; days and places without points have 0.
        unusual = square - np.outer(share, always)
        unusual /= np.outer(np.sqrt(np.where(share > 0, share, 1)), np.sqrt(np.where(always > 0, always, 1)))
        # The most unusual day with enough points most often shows that few others matter.
        day, place = np.divmod([(unusual * (square >= least)).argmax()], len(always))
        best = max(best, highest_around(day, place))
        # Taking the largest e in (N - e) / (N + e) asks a little less than the bound does.
        most = always.max() * min(longest * share.max(), 1.0)
        asked = 2 * (max(best, 0.0) - 1e-5) * (total - most) / (total + most) / longest
        day, place = np.divmod(np.flatnonzero(unusual > max(asked, 0.0) ** 0.5 * (1 - 1e-9)), len(always))
        best = max(best, highest_around(day, place))
    return best


def surges(points: DataFrame, sides: int = 5, longest: int = 3, least: int = 10, tables: int = 99, seed: int = 11,
           lat: str = "start_lat", lon: str = "start_lon", time: str = "pickup_ts") -> DataFrame:
    """For each day the window starting on it whose points most exceed the expected number.

    Returns ``first_date, days, side, cell_lat, cell_lon, points, expected, llr, p_value``. A
    window is a square of 1 to ``sides`` cells a side on 1 to ``longest`` days with at least
    ``least`` points. Expected is the square's share of all points times the days' points, and
    ``llr`` the log likelihood ratio. Equal ratios go to fewer days, then the smaller side, then
    the lower cell. ``p_value`` is the share of this and ``tables`` random tables that hold a
    ratio as high. Days without such a window, and rows without position or time, are left out.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    counted = (assign_cells(points.where(F.col(time).isNotNull()), lat=lat, lon=lon)
               .groupBy("cell_lat", "cell_lon", F.to_date(time).alias("date")).count().checkpoint())
    dates = {r["date"]: r["n"] for r in counted.groupBy("date").agg(F.sum("count").alias("n")).collect()}
    result = "first_date date, days int, side int, cell_lat int, cell_lon int, points long, expected double, llr double, p_value double"
    if not dates:
        return spark.createDataFrame([], result)
    first = min(dates)
    per_day = np.zeros((max(dates) - first).days + longest, dtype="int64")
    for date, n in dates.items():
        per_day[(date - first).days] = n

    series = counted.groupBy("cell_lat", "cell_lon").agg(
        F.sum("count").alias("total"), F.collect_list(F.struct(F.date_diff("date", F.lit(first)).alias("day"), "count")).alias("s"))
    cells = series.select("cell_lat", "cell_lon", "total")
    # A cell has as many points in every table, so the same tiles are worth a scan in all of them.
    tile = ["tile_lat", "tile_lon"]
    busy = _in_tiles(cells, sides).groupBy(tile).agg(F.sum("total").alias("held")).where(F.col("held") >= least).select(tile).checkpoint()
    observed = _in_tiles(series, sides).join(busy, tile, "left_semi").select(
        F.lit(0).alias("run"), *tile, "cell_lat", "cell_lon", F.col("s.day").alias("days"), F.col("s.count").alias("points"))
    every = observed.unionByName(_in_tiles(_random_tables(cells, per_day, tables, seed, busy), sides))

    def scan_tile(key: tuple[Any, ...], cells: pd.DataFrame) -> pd.DataFrame:
        # The block only has places from which a square reaches a cell with points.
        (south, height), (west, width) = [
            (start := max(at * TILE, int(of.min()) - sides + 1), min(at * TILE + TILE - 1, int(of.max())) - start + sides)
            for at, of in ((key[1], cells["cell_lat"]), (key[2], cells["cell_lon"]))]
        cube = np.zeros((len(per_day), height, width), dtype="int64")
        for c in cells.itertuples():
            cube[c.days, c.cell_lat - south, c.cell_lon - west] = c.points
        if key[0] > 0:
            # Of a random table only the highest ratio counts.
            ratio = highest_ratio(cube, per_day, sides, longest, least)
            return pd.DataFrame({"run": [key[0]], **dict.fromkeys(["day", "days", "side", "cell_lat", "cell_lon", "points"], 0), "expected": 0.0, "llr": ratio})
        best = scan(cube, per_day, sides, longest, least)
        return best.assign(run=key[0], cell_lat=best["cell_lat"] + south, cell_lon=best["cell_lon"] + west)

    found = every.groupBy("run", *tile).applyInPandas(scan_tile, f"run int, {FOUND}").checkpoint()

    highest = found.where("run > 0").groupBy("run").agg(F.max("llr").alias("llr"))
    chance = sorted(r["llr"] for r in highest.collect())
    order = F.struct(-F.col("llr"), "days", "side", "cell_lat", "cell_lon")
    best = found.where("run = 0").groupBy("day").agg(F.min_by(F.struct("*"), order).alias("w")).select("w.*")
    as_high = F.size(F.filter(F.array(*map(F.lit, chance)).cast("array<double>"), lambda x: x >= F.col("llr")))
    return best.select(F.date_add(F.lit(first), F.col("day")).alias("first_date"), "days", "side", "cell_lat", "cell_lon", "points",
                       "expected", "llr", ((as_high + 1) / F.lit(tables + 1)).alias("p_value"))
