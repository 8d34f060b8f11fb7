"""Tables behind reports, charts and maps.

Each function turns a (small) result - the top hot cells, the scored zones -
into the rows a console report, histogram, heatmap or map layer shows, using
Spark expressions only, so the same code runs on any result size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import DEFAULT_CELL_SIZE, cell_corner
from gridstat.functions.formatting import fixed, with_separators


def summarize_cells(cells: DataFrame) -> DataFrame:
    """One row: how many cells, total points, and score and count spread.

    An empty input gives ``cells = 0``, ``total_count = 0`` and NULLs.
    """
    return cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"),
        F.min("g_score").alias("min_g"), F.max("g_score").alias("max_g"),
        F.avg("g_score").alias("mean_g"),
        F.min("count").cast("long").alias("min_count"), F.max("count").cast("long").alias("max_count"),
        F.avg("count").alias("mean_count"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The summary as labelled text rows (metric, value).

    Scores get two decimals, point counts get thousands separators, and the
    mean count is rounded to an integer; rounding is half away from zero.
    """
    def count_text(c):
        return with_separators(c, 0)

    metrics = [
        ("hotspots", F.col("cells").cast("string")),
        ("total_pickups", count_text("total_count")),
        ("g_min", fixed("min_g", 2)),
        ("g_max", fixed("max_g", 2)),
        ("g_mean", fixed("mean_g", 2)),
        ("count_min", count_text("min_count")),
        ("count_max", count_text("max_count")),
        ("count_mean", count_text("mean_count")),
    ]
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value"))
                      for name, value in metrics])
    return summary.select(F.inline(pairs))


def heatmap_bins(cells: DataFrame, value: str = "g_score", cells_per_bin: int = 10) -> DataFrame:
    """2-D bins of ``cells_per_bin`` x ``cells_per_bin`` cells anchored at 0.

    ``bin_lat = floor(cell_lat / k)``, so -7398 falls in bin -740 for k = 10.
    """
    k = F.lit(cells_per_bin)
    return (cells.groupBy(F.floor(F.col("cell_lat") / k).cast("int").alias("bin_lat"),
                          F.floor(F.col("cell_lon") / k).cast("int").alias("bin_lon"))
            .agg(F.count(F.lit(1)).alias("cells"), F.sum(value).alias("total")))


def histogram(df: DataFrame, column: str, bin_width: float = 0.5) -> DataFrame:
    """Half-open bins [lo, hi) of fixed width anchored at 0, non-empty only."""
    w = float(bin_width)
    return (df.filter(F.col(column).isNotNull() & ~F.isnan(column))
            .groupBy(F.floor(F.col(column) / F.lit(w)).cast("long").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("bin", (F.col("bin") * F.lit(w)).alias("lo"),
                    (F.col("bin") * F.lit(w) + F.lit(w)).alias("hi"), "n"))


CELL_LAYER_COLUMNS = ("cell_lat", "cell_lon", "latitude", "longitude", "count", "g_score")


def cell_layer(cells: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Map markers: add the cell corner position; size comes from count, colour from score."""
    return (cells.withColumn("latitude", cell_corner("cell_lat", cell_size))
            .withColumn("longitude", cell_corner("cell_lon", cell_size)))


def zone_report(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Text columns for the top zones: name, pickups, density and z-score."""
    return (ranked.filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int").alias("rank"), "zone_name",
                    with_separators("count", 0).alias("pickups"),
                    with_separators("density", 1).alias("density"),
                    fixed("z_score", 2).alias("z_score")))
