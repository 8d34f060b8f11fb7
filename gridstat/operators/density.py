"""Dense areas of any shape: density clusters of positions (DBSCAN).

A position is core when enough points lie within reach of it; core positions
within reach of each other share a cluster, and other positions within reach of
a core one join its cluster.

Positions are first counted per small cube of space. Cubes alone settle most of the
ground: all positions of a cube are core, or none is, or all lie near a core one. Only
where cubes leave the answer open are single positions measured. For that the ground is
dealt to tiles that reach a little into their neighbours, and each is looked at by itself,
so pairs of cubes or positions are never listed as rows.

Cubes, unlike squares of latitude and longitude, need no special care at the poles and the
date line.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.operators.nearest import EARTH_RADIUS
from gridstat.operators.regions import smallest_labels
from gridstat.plans.workspace import ensure_checkpoint_dir

AXES = ("x", "y", "z")
CUBE = ["cube_x", "cube_y", "cube_z"]
TILE = ["tile_x", "tile_y", "tile_z"]
#: Cubes along the reach, and how far a tile looks into its neighbours.
CUBES = 32
EDGE = CUBES + 1
#: Cubes along a tile in which cubes are counted, and along one in which positions are measured.
WIDE, NARROW = 4 * CUBES, 2 * CUBES
#: A box is an eighth of the reach wide; boxes that may or may not touch are cut into smaller ones, at last into positions.
CUT = 8
SMALLEST = 3
PAIRS_AT_ONCE = 1 << 20
LONG_CUBE = ", ".join(f"{c} long" for c in CUBE)
CLUSTER = ["cluster_lat", "cluster_lon"]


def _straight(reach: float) -> float:
    return 2 * EARTH_RADIUS * math.sin(reach / (2 * EARTH_RADIUS))


def weight_within(asked: np.ndarray, others: np.ndarray, weights: np.ndarray, reach: float, blur: float = 0.0,
                  least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most weight of ``others`` within straight ``reach`` of each point ``asked``.

    Points lie close together on the globe and are known to ``blur``. They are counted on a
    grid by whole runs of squares. With ``least``, points for which that leaves open whether
    there is as much within reach are measured, and have both numbers alike.
    """
    up = others.mean(axis=0, keepdims=True)
    flat = np.linalg.svd(up)[2][1:].T
    a, o = asked @ flat, others @ flat
    side = reach / min(max(math.sqrt(len(others)) / 4, 16), 512)
    # Flattened ground shortens distances by far less than this.
    near, far = (reach * (1 - 1e-6) - 2 * blur) / side, (reach * (1 + 1e-6) + 2 * blur) / side
    rows = math.ceil(far) + 1
    corner = a.min(axis=0) - (rows + 2) * side
    height, width = np.floor((a.max(axis=0) - corner) / side).astype(int) + rows + 3
    square = np.floor((o - corner) / side).astype(int)
    on = ((square >= 0) & (square < (height, width))).all(axis=1)
    square, others, weights = square[on, 0] * width + square[on, 1], others[on], weights[on]
    order = np.argsort(square, kind="stable")
    others, weights = others[order], weights[order]
    start = np.concatenate([[0], np.cumsum(np.bincount(square, minlength=height * width))])
    before = np.concatenate([[0], np.cumsum(weights)])[start]

    place = np.floor((a - corner) / side).astype(int)
    squares, of = np.unique(place[:, 0] * width + place[:, 1], return_inverse=True)
    step = np.arange(-rows, rows + 1)
    outer = np.floor(np.sqrt(np.maximum(far ** 2 - np.maximum(np.abs(step) - 1, 0) ** 2, 0))).astype(int) + 1
    inner = np.floor(np.sqrt(np.maximum(max(near, 0) ** 2 - (np.abs(step) + 1) ** 2, 0))).astype(int) - 1
    low, high = np.zeros(len(squares), "int64"), np.zeros(len(squares), "int64")
    for d, i, j in zip(step * width, inner, outer):
        high += before[squares + d + j + 1] - before[squares + d - j]
        if i >= 0:
            low += before[squares + d + i + 1] - before[squares + d - i]
    least_of, most_of = low[of], high[of]
    if least is None:
        return least_of, most_of

    # Per row of squares, those left and right of the ones that lie within reach as a whole.
    first = np.concatenate([step * width - outer, step * width + np.where(inner < 0, 0, inner + 1)])
    last = np.concatenate([step * width - np.maximum(inner, 0) - 1, step * width + outer]) + 1
    by_square = np.argsort(of, kind="stable")
    ends = np.cumsum(np.bincount(of, minlength=len(squares)))
    for k in np.flatnonzero((low < least) & (high >= least)):
        begin, count = start[squares[k] + first], start[squares[k] + last] - start[squares[k] + first]
        ring = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        some = by_square[ends[k - 1] if k else 0:ends[k]]
        for part in np.array_split(some, 1 + len(some) * len(ring) // PAIRS_AT_ONCE):
            apart = sum((asked[part, None, i] - others[None, ring, i]) ** 2 for i in range(3))
            least_of[part] = most_of[part] = low[k] + (apart <= reach ** 2) @ weights[ring]
    return least_of, most_of


def _numbered(parts: DataFrame, tile: int, *columns: str) -> DataFrame:
    """``parts``, whose tile is known, with ``at``, the number of their cube in it."""
    size = tile + 2 * EDGE
    x, y, z = [F.col(c) - F.col(t) * tile + EDGE for t, c in zip(TILE, CUBE)]
    return parts.select(*TILE, ((x * size + y) * size + z).alias("at"), *columns)


def _tiled(parts: DataFrame, tile: int, *columns: str) -> DataFrame:
    """``parts`` in each tile that they lie in or near."""
    for t, c in zip(TILE, CUBE):
        parts = parts.withColumn(t, F.explode(F.array_distinct(F.array(*[F.floor((F.col(c) + d) / tile) for d in (-EDGE, 0, EDGE)]))))
    return _numbered(parts, tile, *columns)


def _cubes_at(key: tuple[Any, ...], at: pd.Series, tile: int) -> tuple[np.ndarray, np.ndarray]:
    """The cubes that ``at`` numbers in a tile, and which of them are the tile's own."""
    inside = np.stack(np.unravel_index(at.to_numpy(), (tile + 2 * EDGE,) * 3), axis=1) - EDGE
    return inside + np.array(key, "int64") * tile, ((inside >= 0) & (inside < tile)).all(axis=1)


def _space(places: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(places["lat"].to_numpy()), np.radians(places["lon"].to_numpy())
    return EARTH_RADIUS * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _core_cubes(cubes: DataFrame, reach: float, least: float) -> DataFrame:
    """The cubes in which all places are core, and those in which some may be (``is_core`` false)."""
    side, straight = reach / CUBES, _straight(reach)

    def count(key: tuple[Any, ...], tile: pd.DataFrame) -> pd.DataFrame:
        at, own = _cubes_at(key, tile["at"], WIDE)
        points = tile["points"].to_numpy()
        if points.sum() < least or not own.any():
            return pd.DataFrame(columns=[*CUBE, "is_core"])
        middle = (at + 0.5) * side
        low, high = weight_within(middle[own], middle, points, straight, side * math.sqrt(3) / 2)
        return pd.DataFrame(at[own], columns=CUBE).assign(is_core=low >= least)[high >= least]

    return (_tiled(cubes, WIDE, "points").groupBy(*TILE)
            .applyInPandas(count, f"{LONG_CUBE}, is_core boolean").checkpoint())


def _measured(placed: DataFrame, split: DataFrame, reach: float, least: float) -> DataFrame:
    """The places of the cubes ``split``, with ``is_core``."""
    straight = _straight(reach)

    def measure(key: tuple[Any, ...], places: pd.DataFrame, cubes: pd.DataFrame) -> pd.DataFrame:
        asked = places["at"].isin(cubes["at"]).to_numpy()
        if not asked.any():
            return pd.DataFrame(columns=["lat", "lon", "points", *CUBE, "is_core"])
        space = _space(places)
        low, _ = weight_within(space[asked], space, places["points"].to_numpy(), straight, least=least)
        found = places.loc[asked, ["lat", "lon", "points"]].reset_index(drop=True)
        found[CUBE] = _cubes_at(key, places["at"][asked], NARROW)[0]
        return found.assign(is_core=low >= least)

    own = _numbered(split.withColumns({t: F.floor(F.col(c) / NARROW) for t, c in zip(TILE, CUBE)}), NARROW)
    # Each such tile has its share of all points around it, so there are never many.
    tiles = F.broadcast(own.select(*TILE).distinct())
    around = _tiled(placed, NARROW, "lat", "lon", "points").join(tiles, TILE, "left_semi")
    return (around.groupBy(*TILE).cogroup(own.groupBy(*TILE))
            .applyInPandas(measure, f"lat double, lon double, points long, {LONG_CUBE}, is_core boolean")
            .checkpoint())


def _box(level: int, reach: float) -> Column:
    if level > SMALLEST:
        return F.array(*AXES)
    return F.array(*[F.floor(F.col(a) / (reach / CUT ** level)) for a in AXES])


def _part(places: DataFrame) -> DataFrame:
    """Per cube the extent, the first position and the points of its ``places``."""
    return places.groupBy(*CUBE).agg(*[f(a).alias(f"{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)],
                                     F.min(F.struct("lat", "lon")).alias("first"), F.sum("points").alias("points"))


def _boxes(places: DataFrame, level: int, reach: float, side: str) -> DataFrame:
    """The filled boxes of a level: the box around each, ``<side>``, its own name, ``<side>_in``, and extent."""
    edges = [f(a).alias(f"{side}_{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)]
    return places.groupBy(_box(level - 1, reach).alias(side), _box(level, reach).alias(f"{side}_in")).agg(*edges)


def _near(pairs: DataFrame, reach: float) -> DataFrame:
    """The ``pairs`` of boxes that hold places within reach of each other, or may do so.

    ``within`` tells those in which every place is within reach of every other.
    """
    gap = " + ".join(f"pow(greatest(0D, a_min_{d} - b_max_{d}, b_min_{d} - a_max_{d}), 2)" for d in AXES)
    span = " + ".join(f"pow(greatest(a_max_{d} - b_min_{d}, b_max_{d} - a_min_{d}), 2)" for d in AXES)
    straight = _straight(reach) ** 2
    return (pairs.where(F.expr(gap) <= straight)
            .select(F.col("a_in").alias("a"), F.col("b_in").alias("b"), "u", "w", (F.expr(span) <= straight).alias("within")))


def _around(box: str) -> Column:
    return F.explode(F.array(*[F.array(*[F.col(box)[i] + step for i, step in enumerate(steps)])
                               for steps in product((-1, 0, 1), repeat=3)]))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``v, label`` for every ``node``, alike for those that ``links`` (src, dst) connect."""
    nodes, edges = nodes.checkpoint(), _both_ways(links).checkpoint()
    around = nodes.select(F.col("node").alias("v"), F.col("node").alias("label")).unionByName(edges.select(F.col("src").alias("v"), F.col("dst").alias("label")))
    return smallest_labels(around.groupBy("v").agg(F.min("label").alias("label")), edges)


def _joined(boxes: DataFrame, links: DataFrame) -> DataFrame:
    """``boxes`` with the labels that ``links`` (u, w) connect made alike."""
    merged = _connected(boxes.select(F.col("label").alias("node")).distinct(), links.select(F.col("u").alias("src"), F.col("w").alias("dst")))
    return boxes.join(merged.select(F.col("v").alias("label"), F.col("label").alias("whole")), "label").drop("label").withColumnRenamed("whole", "label").checkpoint()


def _with_clusters(cores: DataFrame, places: DataFrame, reach: float) -> DataFrame:
    """The cubes ``cores`` with ``cluster``, the position of the first core place of their cluster.

    ``cores`` have the extent and first position of their core places, which are among
    ``places``. Boxes that touch are within reach of each other, so they are linked first; other
    boxes are looked at only if nothing connects them yet, and cut further if they may or may not
    be within reach.
    """
    box = F.array(*[F.floor(F.col(c) / (CUBES // CUT)) for c in CUBE])
    boxes = cores.groupBy(box.alias("box")).agg(
        *[f(f"{f.__name__}_{a}").alias(f"{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)], F.min("first").alias("first")).withColumn("v", F.xxhash64("box")).checkpoint()
    touching = boxes.select(F.col("v").alias("src"), _around("box").alias("box")).join(boxes.select("box", F.col("v").alias("dst")), "box").where("src < dst")
    boxes = boxes.join(_connected(boxes.select(F.col("v").alias("node")), touching), "v").checkpoint()

    def side(name: str, label: str) -> DataFrame:
        return boxes.select(F.transform("box", lambda i: F.floor(i / CUT)).alias("large"), F.col("box").alias(f"{name}_in"), F.col("label").alias(label),
                            *[F.col(f"{f}_{a}").alias(f"{name}_{f}_{a}") for f in ("min", "max") for a in AXES])

    left = side("a", "u")
    apart = left.withColumn("large", _around("large")).join(side("b", "w"), "large").where("u < w")
    found = _near(apart, reach).checkpoint()
    if not found.isEmpty():
        boxes = _joined(boxes, found.where("within").select("u", "w").distinct())
        label = [boxes.select(F.col("box").alias(end), F.col("label").alias(name)) for end, name in (("a", "u"), ("b", "w"))]
        pairs = found.where("NOT within").select("a", "b").join(label[0], "a").join(label[1], "b").where("u <> w").select(
            "a", "b", F.least("u", "w").alias("u"), F.greatest("u", "w").alias("w")).checkpoint()
        links = []
        if not pairs.isEmpty():
            open_boxes = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
            places = places.join(open_boxes, box == F.col("a"), "left_semi").checkpoint()
        for level in range(2, SMALLEST + 2):
            if pairs.isEmpty():
                break
            found = _near(pairs.join(_boxes(places, level, reach, "a"), "a").join(_boxes(places, level, reach, "b"), "b"), reach).checkpoint()
            links.append(found.where("within").select("u", "w").distinct().checkpoint())
            pairs = found.where("NOT within").select("a", "b", "u", "w").join(links[-1], ["u", "w"], "left_anti").checkpoint()
        if links:
            boxes = _joined(boxes, reduce(DataFrame.unionByName, links))
    first = boxes.groupBy("label").agg(F.min("first").alias("cluster"))
    named = boxes.join(first, "label").select("box", "cluster")
    return cores.join(named, box == F.col("box")).select(
        *CUBE, "split", F.col("cluster.lat").alias("cluster_lat"), F.col("cluster.lon").alias("cluster_lon")).checkpoint()


def _first_cluster(asked: np.ndarray, cores: np.ndarray, clusters: np.ndarray, reach: float, blur: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The first of the ``clusters`` of ``cores`` within reach of each point ``asked``, else NaN, and where ``blur`` leaves it open."""
    names, which = np.unique(clusters, axis=0, return_inverse=True)
    best, unclear = np.full((len(asked), 2), np.nan), np.zeros(len(asked), bool)
    left = np.arange(len(asked))
    for i, name in enumerate(names):
        if not len(left):
            break
        same = cores[which.ravel() == i]
        low, high = weight_within(asked[left], same, np.ones(len(same), "int64"), reach, blur, None if blur else 1)
        best[left[low > 0]] = name
        unclear[left[(low == 0) & (high > 0)]] = True
        left = left[high == 0]
    return best, unclear


def _joining_cubes(cubes: DataFrame, reach: float) -> DataFrame:
    """What places that are not core join, by cube; ``cubes`` have a cluster if they stand for core places.

    ``role`` is "joins" for cubes whose places all join the cluster given, "open" for those
    whose places have to be measured, and "core" for cubes with the core places needed for that.
    """
    side, straight = reach / CUBES, _straight(reach)
    blur = side * math.sqrt(3) / 2

    def join(key: tuple[Any, ...], tile: pd.DataFrame) -> pd.DataFrame:
        at, own = _cubes_at(key, tile["at"], WIDE)
        core = tile["cluster_lat"].notna().to_numpy()
        asked = np.flatnonzero(own & ~core)
        found = tile[["split", *CLUSTER]].reset_index(drop=True)
        found[CUBE] = at
        if not len(asked) or not core.any():
            return found.assign(role="")[:0]
        middle = (at + 0.5) * side
        best, unclear = _first_cluster(middle[asked], middle[core], found.loc[core, CLUSTER].to_numpy(), straight, blur)
        found.loc[asked, CLUSTER] = best
        needed = np.zeros(0, "int64")
        if unclear.any():
            near = weight_within(middle[core], middle[asked[unclear]], np.ones(unclear.sum(), "int64"), straight, blur)[1]
            needed = np.flatnonzero(core)[near > 0]
        joins = asked[~unclear & ~np.isnan(best[:, 0])]
        return pd.concat([found.loc[rows].assign(role=role) for rows, role in ((joins, "joins"), (asked[unclear], "open"), (needed, "core"))])

    return (_tiled(cubes, WIDE, "split", *CLUSTER).groupBy(*TILE)
            .applyInPandas(join, f"{LONG_CUBE}, split boolean, cluster_lat double, cluster_lon double, role string").distinct().checkpoint())


def _joining_places(places: DataFrame, reach: float) -> DataFrame:
    """The ``places`` without a cluster that lie within reach of some with one, and the first such cluster."""
    straight = _straight(reach)

    def join(key: tuple[Any, ...], tile: pd.DataFrame) -> pd.DataFrame:
        core = tile["cluster_lat"].notna().to_numpy()
        asked = _cubes_at(key, tile["at"], NARROW)[1] & ~core
        found = tile.loc[asked, ["lat", "lon", "points", *CLUSTER]]
        if not asked.any() or not core.any():
            return found[:0]
        space = _space(tile)
        found[CLUSTER] = _first_cluster(space[asked], space[core], tile.loc[core, CLUSTER].to_numpy(), straight)[0]
        return found[found["cluster_lat"].notna()]

    return (_tiled(places, NARROW, "lat", "lon", "points", *CLUSTER).groupBy(*TILE)
            .applyInPandas(join, "lat double, lon double, points long, cluster_lat double, cluster_lon double"))


def density_clusters(points: DataFrame, reach_km: float = 0.25, share: float = 0.002,
                     lat: str = "start_lat", lon: str = "start_lon") -> DataFrame:
    """``lat, lon, points, is_core, cluster_lat, cluster_lon`` for each distinct position in a cluster.

    A position is core if at least ``share`` of all points lie within ``reach_km`` of it by
    great circle. A cluster is named by its first core position in order of latitude and
    longitude; a position within reach of several clusters joins the first of them and links
    none. Rows without a position on the globe are left out and not counted.
    """
    ensure_checkpoint_dir(points.sparkSession)
    places = (points.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
              .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
              .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("points")).checkpoint())
    total = places.agg(F.sum("points")).first()[0] or 0
    y, x = F.radians("lat"), F.radians("lon")
    space = {"x": EARTH_RADIUS * F.cos(y) * F.cos(x), "y": EARTH_RADIUS * F.cos(y) * F.sin(x), "z": EARTH_RADIUS * F.sin(y)}
    # Positions are worked out anew where needed: that is cheaper than to keep them.
    placed = places.withColumns(space).withColumns({c: F.floor(F.col(a) / (reach_km / CUBES)) for c, a in zip(CUBE, AXES)})
    cubes = _part(placed).checkpoint()

    settled = _core_cubes(cubes.select(*CUBE, "points"), reach_km, share * total)
    measured = _measured(placed, settled.where("NOT is_core").select(*CUBE), reach_km, share * total)
    whole = cubes.join(settled.where("is_core"), CUBE).drop("is_core").withColumn("split", F.lit(False))
    some = measured.where("is_core").withColumns(space)
    cores = whole.unionByName(_part(some).withColumn("split", F.lit(True))).checkpoint()
    core_places = placed.join(cores.where("NOT split").select(*CUBE), CUBE, "left_semi").unionByName(some.drop("is_core"))
    cores = _with_clusters(cores, core_places, reach_km)

    others = cubes.select(*CUBE).join(settled, CUBE, "left").where("is_core IS NULL OR NOT is_core").select(
        *CUBE, F.col("is_core").isNotNull().alias("split"), *[F.lit(None).cast("double").alias(c) for c in CLUSTER])
    joining = _joining_cubes(cores.unionByName(others), reach_km)

    # Places of split cubes are core or not one by one, those of other cubes all alike.
    def with_clusters(named: DataFrame) -> DataFrame:
        columns = [*CUBE, "lat", "lon", "points", "is_core", *CLUSTER]
        return placed.join(named.where("NOT split"), CUBE).select(*columns).unionByName(
            measured.join(named.where("split"), [*CUBE, "is_core"]).select(*columns))

    near = with_clusters(joining.where("role <> 'joins'").withColumn("is_core", F.col("role") == "core"))
    found = with_clusters(cores.withColumn("is_core", F.lit(True)).unionByName(
        joining.where("role = 'joins'").drop("role").withColumn("is_core", F.lit(False))))
    return found.drop(*CUBE).unionByName(_joining_places(near, reach_km).withColumn("is_core", F.lit(False)))
