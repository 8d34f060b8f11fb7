"""One-pass summaries of the grid for very large inputs.

Each estimate is a mergeable sketch aggregated in a single pass: partial
sketches are built on every map task and merged once, so the cost is one
scan and a tiny final merge, however large and skewed the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import cell_key, key_lat, key_lon
from gridstat.functions.stats import getis_ord_score
from gridstat.operators.getis_ord import gi_star
from gridstat.operators.grid import DEFAULT_MIN_COUNT, retain_cells

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_cells(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``cells`` = HyperLogLog++ estimate of the distinct cells.

    The relative standard error is ``rsd`` (1% by default), so the estimate
    is within 5% with overwhelming probability.
    """
    return cells.agg(F.approx_count_distinct(cell_key(), rsd=rsd).cast("double").alias("cells"))


def approx_count_quantiles(counts: DataFrame, probabilities: Sequence[float] = DEFAULT_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """One row per probability: the approximate quantile of per-cell counts.

    The rank error is at most ``1 / accuracy`` of the number of cells.
    """
    ps = [float(p) for p in probabilities]
    q = counts.agg(F.percentile_approx("count", ps, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("count_at_p"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double").alias("p"),
                                            F.col("count_at_p").cast("long").alias("count_at_p"))


def approx_heavy_cells(cells: DataFrame, share: float = 0.01, slack: float = 0.0005,
                       max_items: int = 10_000) -> DataFrame:
    """Cells holding at least ``share`` of all points, from a frequent-items sketch.

    The sketch tracks ``max_items`` counters, so each estimated count is
    within a few ten-thousandths of the total; cells are kept when the
    estimate reaches ``share - slack`` of the total, which catches every
    cell at ``share`` and none far below it.
    """
    k = int(1 / max(share - slack, 1e-9)) + 1
    keyed = cells.select(cell_key().alias("_key"))
    summary = keyed.agg(F.count(F.lit(1)).alias("n"),
                        F.expr(f"approx_top_k(_key, {k}, {max_items})").alias("top"))
    heavy = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("key"), F.col("t.count").alias("est_count"))
    return (heavy.filter(F.col("est_count") >= F.col("n") * F.lit(share - slack))
            .select(key_lat("key").alias("cell_lat"), key_lon("key").alias("cell_lon"),
                    F.col("est_count").cast("long").alias("est_count")))


def sampled_points(points: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the points: each row kept with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    return points.sample(withReplacement=False, fraction=fraction, seed=seed)


def sampled_min_count(fraction: float, min_count: int = DEFAULT_MIN_COUNT) -> int:
    """Support threshold on the sample matching ``min_count`` on the full data."""
    return max(1, int(round(min_count * fraction)))


def sampled_scores(counts: DataFrame, fraction: float, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """3x3 G* of the cells of a sampled grid, with bounds for the score on the full data.

    Two things blur a sampled score: the noise in the neighbourhood's own count,
    and not knowing which thin cells reach ``min_count`` on the full data. So the
    grid is scored once with every cell that may reach it and once with those
    that almost surely do, each with two standard errors of the neighbourhood's
    count on either side; ``g_low`` and ``g_high`` enclose both. Wide bounds say
    that the sample is too small for the score to be trusted.
    """
    expected = min_count * fraction
    sure = math.ceil(expected + 2 * math.sqrt(expected * (1 - fraction)))
    blur = 2 * F.sqrt(F.col("weighted_sum") * F.lit(1 - fraction))

    def scored(support: int) -> DataFrame:
        parts = gi_star(retain_cells(counts, support)).withColumns(
            {"low_sum": F.col("weighted_sum") - blur, "high_sum": F.col("weighted_sum") + blur})
        low, high = (getis_ord_score(c, "sum_weights", "sum_sq_weights", "n", "mean", "std") for c in ("low_sum", "high_sum"))
        return parts.select("cell_lat", "cell_lon", "count", "g_score", low.alias("g_low"), high.alias("g_high"))

    sure_cells = scored(sure).select("cell_lat", "cell_lon", F.col("g_low").alias("_low"), F.col("g_high").alias("_high"))
    return scored(sampled_min_count(fraction, min_count)).join(sure_cells, ["cell_lat", "cell_lon"], "left").select(
        "cell_lat", "cell_lon", "count", "g_score", F.least("g_low", "_low").alias("g_low"),
        F.greatest("g_high", "_high").alias("g_high"))
