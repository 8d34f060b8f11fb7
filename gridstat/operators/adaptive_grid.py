"""A grid that is fine where points are dense and coarse where they are thin.

Squares are split into quarters while they hold many points. As a quarter never
holds more than its square, the level at which splitting stops follows from
the counts of all levels at once, without going down level by level. Only
squares with more than a fixed share of all points are split, so their list is
short whatever the number of points.

Neighbouring leaves may differ in size. Each leaf looks for neighbours of its
own size or larger, at most nine places per level; what it finds also has it
as a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.stats import getis_ord_score
from gridstat.operators.getis_ord import with_moments
from gridstat.operators.grid import DEFAULT_MIN_COUNT, cell_grid
from gridstat.plans.workspace import ensure_checkpoint_dir

FINEST_LEVEL = 5
FINEST_SIDE = 0.0025
LEVEL_OF_UNIT_DENSITY = 3
SQUARE = ["level", "cell_lat", "cell_lon"]


def adaptive_leaves(points: DataFrame, most: int = 40, one_in: int = 1000, lat: str = "start_lat",
                    lon: str = "start_lon") -> DataFrame:
    """The occupied squares that are not split further: ``level``, ``cell_lat``, ``cell_lon``, ``count``.

    A square above the finest level is split if it holds more than ``most``
    points and more than one in ``one_in`` of all. Indexes are coordinates over
    the side of the level's squares, rounded down.
    """
    ensure_checkpoint_dir(points.sparkSession)
    levels = F.expr(f"transform(sequence(0, {FINEST_LEVEL}), l -> struct(l AS level, shiftright(cell_lat, {FINEST_LEVEL} - l) "
                    f"AS up_lat, shiftright(cell_lon, {FINEST_LEVEL} - l) AS up_lon))")
    squares = (cell_grid(points, lat, lon, FINEST_SIDE, "floor").select("count", F.inline(levels))
               .groupBy("level", F.col("up_lat").alias("cell_lat"), F.col("up_lon").alias("cell_lon"))
               .agg(F.sum("count").alias("count")).checkpoint())
    total = squares.where("level = 0").agg(F.sum("count")).scalar()
    is_split = (F.col("level") < FINEST_LEVEL) & (F.col("count") > most) & (F.col("count") * one_in > total)
    # Fewer than ``one_in`` squares a level can be split.
    quarters = squares.where(is_split).select((F.col("level") + 1).alias("level"), F.col("cell_lat").alias("up_lat"),
                                              F.col("cell_lon").alias("up_lon"))
    below = (squares.where(~is_split).withColumns({"up_lat": F.shiftright("cell_lat", 1), "up_lon": F.shiftright("cell_lon", 1)})
             .join(F.broadcast(quarters), ["level", "up_lat", "up_lon"], "left_semi"))
    return squares.where(~is_split & (F.col("level") == 0)).unionByName(below.drop("up_lat", "up_lon"))


def _larger_neighbours() -> F.Column:
    """Every square of the leaf's level or a coarser one that touches the leaf, itself included."""
    def span(index: str) -> str:
        low = f"shiftleft({index}, {FINEST_LEVEL} - level)"
        return (f"sequence(shiftright({low} - 1, {FINEST_LEVEL} - l), "
                f"shiftright({low} + shiftleft(1, {FINEST_LEVEL} - level), {FINEST_LEVEL} - l))")
    return F.expr(f"flatten(flatten(transform(sequence(0, level), l -> transform({span('cell_lat')}, a -> "
                  f"transform({span('cell_lon')}, o -> struct(l AS other_level, a AS other_lat, o AS other_lon))))))")


def score_leaves(leaves: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Add ``density``, in points per 0.01-degree square, and ``g_score``: G* over the leaves that touch, itself included.

    Leaves with fewer than ``min_count`` points have no score and are nobody's
    neighbour.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    density = F.col("count") / F.pow(F.lit(4.0), LEVEL_OF_UNIT_DENSITY - F.col("level"))
    dense = leaves.withColumn("density", density).checkpoint()
    retained = dense.where(F.col("count") >= min_count)
    others = retained.select(F.col("level").alias("other_level"), F.col("cell_lat").alias("other_lat"),
                             F.col("cell_lon").alias("other_lon"), F.col("density").alias("other_density"))
    pairs = retained.select(*SQUARE, "density", F.inline(_larger_neighbours())).join(
        others, ["other_level", "other_lat", "other_lon"])
    # A pair of equal size is found from both sides, any other only by the smaller leaf.
    both = F.expr("""filter(array(
        named_struct('level', level, 'cell_lat', cell_lat, 'cell_lon', cell_lon, 'near', other_density, 'counts', true),
        named_struct('level', other_level, 'cell_lat', other_lat, 'cell_lon', other_lon, 'near', density,
                     'counts', other_level < level)), x -> x.counts)""")
    sums = (pairs.select(F.inline(both)).groupBy(*SQUARE)
            .agg(F.sum("near").alias("weighted_sum"), F.count(F.lit(1)).alias("sum_weights")))
    scored = with_moments(sums, "density", source=retained).withColumn("g_score", getis_ord_score(
        "weighted_sum", "sum_weights", "sum_weights", "n", "mean", "std"))
    return dense.join(scored.select(*SQUARE, "g_score"), SQUARE, "left")
