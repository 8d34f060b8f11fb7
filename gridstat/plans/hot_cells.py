"""Hot cells: where do points cluster on the grid?

Points -> cell indexes -> counts per cell -> cells with enough points -> G*
over each cell's neighbourhood -> ranked. Everything before the ranking is
two hash aggregates (the cell counts, then the neighbourhood sums) plus the
one-row moments aggregate that reuses the counts' shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import DEFAULT_CELL_SIZE
from gridstat.operators.getis_ord import gi_star
from gridstat.operators.grid import DEFAULT_MIN_COUNT, cell_grid, retain_cells
from gridstat.operators.ranking import rank_by

DEFAULT_TOP_K = 50
CELL_KEYS = ("cell_lat", "cell_lon")
SIGNIFICANCE = 1.96


def retained_grid(points: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                  cell_size: float = DEFAULT_CELL_SIZE, rounding: str = "trunc",
                  min_count: int = DEFAULT_MIN_COUNT, by: Sequence[str] = ()) -> DataFrame:
    """Counted cells with at least ``min_count`` points (per ``by`` group)."""
    return retain_cells(cell_grid(points, lat, lon, cell_size, rounding, by), min_count)


def score_cells(points: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                cell_size: float = DEFAULT_CELL_SIZE, rounding: str = "trunc",
                min_count: int = DEFAULT_MIN_COUNT, kernel: str = "queen", radius: int = 1,
                include_self: bool = True, ddof: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Every retained cell with its G* score and the score's parts."""
    cells = retained_grid(points, lat, lon, cell_size, rounding, min_count, by)
    return gi_star(cells, kernel, radius, include_self, ddof, by)


def gi_star_cells(points: DataFrame, **options) -> DataFrame:
    """The full scored grid: ``cell_lat, cell_lon, count, g_score``, unranked."""
    by = tuple(options.get("by", ()))
    return score_cells(points, **options).select(*by, *CELL_KEYS, "count", "g_score")


def gi_star_components(points: DataFrame, **options) -> DataFrame:
    """Per retained cell: neighbour count and sum, global moments and score."""
    by = tuple(options.get("by", ()))
    return score_cells(points, **options).select(
        *by, *CELL_KEYS, "count",
        F.col("n_neighbors").cast("long").alias("n_neighbors"),
        F.col("weighted_sum").cast("long").alias("weighted_sum"),
        F.col("sum_weights").cast("double").alias("sum_weights"),
        F.col("n").cast("long").alias("n"), "mean", "std", "g_score")


def hot_cells(points: DataFrame, k: int | None = DEFAULT_TOP_K, **options) -> DataFrame:
    """The ``k`` highest-scoring cells with their 1-based rank (per ``by`` group)."""
    by = tuple(options.get("by", ()))
    scored = gi_star_cells(points, **options)
    return rank_by(scored, "g_score", CELL_KEYS, k, by=by).select(
        *by, *CELL_KEYS, "count", "g_score", F.col("rank").cast("int").alias("rank"))


def significant_cells(scored: DataFrame, threshold: float = SIGNIFICANCE) -> DataFrame:
    """Cells whose score is strictly above ``threshold`` (1.96 is p < 0.05)."""
    return scored.filter(F.col("g_score") > F.lit(threshold))
