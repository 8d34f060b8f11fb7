"""Points to a sparse grid of counted cells.

``assign_cells`` adds the cell indexes, ``count_cells`` counts points per cell
(a partial-then-final hash aggregate, so a busy cell is pre-counted on every
map task and never floods one reducer), and ``retain_cells`` keeps the cells
with enough points. Cells that are dropped do not exist for any later step:
they are neither neighbours nor part of the global moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import (DEFAULT_CELL_SIZE, cell_corner, cell_index,
                                      is_valid_position)

DEFAULT_MIN_COUNT = 10


def valid_points(df: DataFrame, lat: str = "start_lat", lon: str = "start_lon") -> DataFrame:
    """Rows whose two coordinates are both non-null and finite.

    Every such row counts, repeats included; (0, 0) and out-of-range positions
    stay in (use ``in_study_area`` to drop them).
    """
    return df.filter(is_valid_position(lat, lon))


def assign_cells(points: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                 cell_size: float = DEFAULT_CELL_SIZE, rounding: str = "trunc") -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``; rows without a usable position are dropped."""
    return (valid_points(points, lat, lon)
            .withColumn("cell_lat", cell_index(lat, cell_size, rounding))
            .withColumn("cell_lon", cell_index(lon, cell_size, rounding))
            .filter(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()))


def count_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per occupied cell (per ``by`` group): ``count`` = points in it."""
    return (cells.groupBy(*by, "cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("count")))


def retain_cells(counts: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Cells with at least ``min_count`` points (inclusive)."""
    return counts.filter(F.col("count") >= F.lit(min_count))


def cell_grid(points: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
              cell_size: float = DEFAULT_CELL_SIZE, rounding: str = "trunc",
              by: Sequence[str] = ()) -> DataFrame:
    """Points straight to the counted sparse grid, reading only the needed columns."""
    slim = points.select(*by, lat, lon)
    return count_cells(assign_cells(slim, lat, lon, cell_size, rounding), by)


def complete_series(counts: DataFrame, period: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Every retained cell in every period, with ``count`` 0 where it had no points.

    ``counts`` has one row per period and cell. A cell is retained for its
    points over all periods; a period counts when any cell has points in it.
    ``counts`` is read twice, so pass a saved copy when it is costly.
    """
    periods = counts.select(F.array_sort(F.collect_set(period))).scalar()
    dated = F.when(F.col(period).isNotNull(), F.struct(period, "count"))
    cells = (counts.groupBy("cell_lat", "cell_lon")
             .agg(F.sum("count").alias("_total"), F.map_from_entries(F.collect_list(dated)).alias("_counts"))
             .filter(F.col("_total") >= F.lit(min_count)))
    return (cells.select("cell_lat", "cell_lon", "_counts", F.explode(periods).alias(period))
            .select(period, "cell_lat", "cell_lon",
                    F.coalesce(F.try_element_at("_counts", F.col(period)), F.lit(0)).cast("long").alias("count")))


def cell_centre(index: str) -> Column:
    """Middle of a 0.01-degree cell, exact to the last digit; cell 0 reaches to both sides of 0."""
    return (F.col(index).cast("long") * 10 + F.signum(index).cast("long") * 5) / F.lit(1000.0)


def cell_coordinates(cells: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Add ``latitude`` and ``longitude``: the cell corner nearest the origin."""
    return (cells.withColumn("latitude", cell_corner("cell_lat", cell_size))
            .withColumn("longitude", cell_corner("cell_lon", cell_size)))
