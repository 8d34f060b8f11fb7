"""Getis-Ord G* over grid cells or over any weighted graph of locations.

The global moments (n, mean and standard deviation of the values) come from
one aggregate. Without period keys it is a single row, attached to every cell
as a scalar subquery, so there is neither an unpartitioned window nor a cross
join; with period keys (days, months) it is one row per period, joined on
the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.functions.stats import getis_ord_score
from gridstat.operators.neighbours import neighbourhood


def global_moments(df: DataFrame, value: str = "count", by: Sequence[str] = (),
                   ddof: int = 0) -> DataFrame:
    """n, mean and standard deviation of ``value`` (per ``by`` group).

    ``ddof=0`` is the population deviation, ``ddof=1`` the sample deviation.
    """
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 or 1")
    std = F.stddev_pop(value) if ddof == 0 else F.stddev_samp(value)
    return df.groupBy(*by).agg(F.count(F.col(value)).alias("n"),
                               F.avg(F.col(value).cast("double")).alias("mean"),
                               std.alias("std"))


def with_moments(df: DataFrame, value: str = "count", by: Sequence[str] = (),
                 ddof: int = 0, source: DataFrame | None = None) -> DataFrame:
    """Attach ``n``, ``mean`` and ``std`` of ``value`` over ``source`` (default ``df``)."""
    moments = global_moments(source if source is not None else df, value, by, ddof)
    if not by:
        row = moments.select(F.struct("n", "mean", "std").alias("m")).scalar()
        return df.select("*", row.getField("n").alias("n"), row.getField("mean").alias("mean"),
                         row.getField("std").alias("std"))
    return join_on_keys(df, moments, by)


def join_on_keys(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``small`` (one row per key) onto ``df`` with NULL-safe key equality.

    NULL-safe keys keep a NULL period as a group of its own, and they stop the
    optimizer from adding a not-NULL filter to one side only, so both sides
    keep the same plan and Spark computes the shared input once.
    """
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def gi_star(cells: DataFrame, kernel: str = "queen", radius: int = 1, include_self: bool = True,
            ddof: int = 0, by: Sequence[str] = (), value: str = "count") -> DataFrame:
    """Score every cell of ``cells`` (already thinned to the retained cells).

    Returns the grid columns, ``value``, ``n_neighbors``, ``weighted_sum``,
    ``sum_weights``, ``sum_sq_weights``, ``n``, ``mean``, ``std`` and
    ``g_score``. The moments include the scored cell whatever the kernel.
    """
    hood = neighbourhood(cells, kernel, radius, include_self, by, value)
    scored = with_moments(hood, value, by, ddof, source=cells)
    return scored.withColumn("g_score", getis_ord_score("weighted_sum", "sum_weights",
                                                        "sum_sq_weights", "n", "mean", "std"))


def gi_star_spacetime(series: DataFrame, day: str) -> DataFrame:
    """Score every cell of every day over its 3x3 block on that day, the day before and the day after.

    ``series`` has every cell on every day (see ``complete_series``), so the
    block over three days is the sum of the cell's own 3x3 sums on them.
    """
    hood = neighbourhood(series, by=(day,))
    near = Window.partitionBy("cell_lat", "cell_lon").orderBy(F.unix_date(day)).rangeBetween(-1, 1)
    block = hood.select(day, "cell_lat", "cell_lon", "count", F.sum("weighted_sum").over(near).alias("weighted_sum"),
                        F.sum("sum_weights").over(near).alias("sum_weights"))
    return with_moments(block, source=series).withColumn("g_score", getis_ord_score(
        "weighted_sum", "sum_weights", "sum_weights", "n", "mean", "std"))


def getis_ord_weighted(values: DataFrame, weights: DataFrame, key: str = "id",
                       value: str = "value", src: str = "src", dst: str = "dst", w: str = "w",
                       ddof: int = 0, rel_tol: float = 1e-9) -> DataFrame:
    """G* for any values and real-valued weights.

    ``values`` has one row per location (``key``, ``value``); ``weights`` has
    edges (``src``, ``dst``, ``w``) meaning location ``dst`` is a neighbour of
    ``src`` with weight ``w``. Edges must already be restricted to known
    locations; repeated edges for one ordered pair are summed. Returns
    ``key``, ``value``, ``weighted_sum``, ``sum_weights``, ``sum_sq_weights``,
    ``n``, ``mean``, ``std`` and ``g_score`` for every location.
    """
    pair = (weights.groupBy(F.col(src).alias("_src"), F.col(dst).alias("_dst"))
            .agg(F.sum(w).alias("_w")))
    lagged = (pair.join(values.select(F.col(key).alias("_dst"), F.col(value).alias("_x")), "_dst")
              .groupBy("_src")
              .agg(F.sum(F.col("_w") * F.col("_x")).alias("weighted_sum"),
                   F.sum("_w").alias("sum_weights"),
                   F.sum(F.col("_w") * F.col("_w")).alias("sum_sq_weights"))
              .withColumnRenamed("_src", key))
    parts = (values.select(key, value).join(lagged, key, "left")
             .fillna(0.0, ["weighted_sum", "sum_weights", "sum_sq_weights"]))
    scored = with_moments(parts, value, (), ddof, source=values)
    return scored.withColumn("g_score", getis_ord_score("weighted_sum", "sum_weights", "sum_sq_weights",
                                                        "n", "mean", "std", rel_tol=rel_tol))
