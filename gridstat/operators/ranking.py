"""Deterministic ranking and top-k.

Scores are compared after rounding to 6 decimals, so that summation order
cannot reorder near-ties, and ties are broken by the key columns ascending.
A global top-k is a ``TakeOrderedAndProject`` (each task keeps its own k
best, then one merge of at most k rows per task); per-group top-k is a
``row_number`` filter that Spark turns into a partial group limit before the
shuffle. ``number_rows`` ranks a whole table without gathering it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstat.plans.workspace import ensure_checkpoint_dir

SCORE_DECIMALS = 6


def rank_order(score: str, keys: Sequence[str], decimals: int = SCORE_DECIMALS) -> list[Column]:
    """Sort order: rounded score descending (NULL last), then keys ascending."""
    return [F.round(F.col(score), decimals).desc_nulls_last(), *[F.col(k).asc() for k in keys]]


def rank_by(df: DataFrame, score: str, keys: Sequence[str], k: int | None = None,
            by: Sequence[str] = (), rank_col: str = "rank",
            decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Add a 1-based ``rank`` and keep the first ``k`` rows (per ``by`` group).

    With ``k=None`` every row is ranked; use that only on results of bounded
    size (zones, a top-k), as a global ranking runs in one task.
    """
    order = rank_order(score, keys, decimals)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn(rank_col, F.row_number().over(w))
        return ranked.filter(F.col(rank_col) <= k) if k is not None else ranked
    head = df.orderBy(*order).limit(k) if k is not None else df
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted in ranges side by side, saved, with each row's ``_range`` and its place from 0 there, ``_place``.

    Ranges follow one another in the given order. ``df`` is read twice, so pass a
    saved copy when it is costly.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # The upper bits hold the range, the lower 33 the place in it.
    return placed.select(*df.columns, F.shiftright("_id", 33).alias("_range"),
                         F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add gapless numbers from 1 in the given order, for tables of any size.

    Each row knows its place in its range, and ranges follow one another by the
    row counts before them. ``order`` should leave no ties between rows that
    differ. ``df`` is read twice, so pass a saved copy when it is costly.
    """
    placed = in_ranges(df, order)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return (placed.join(F.broadcast(starts), "_range").withColumn(out, F.col("_before") + F.col("_place") + 1)
            .select(*df.columns, out))
