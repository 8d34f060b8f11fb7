"""Column expressions for the Getis-Ord G* statistic and z-scores.

G* of Ord and Getis (1995) for location i, with weights w_ij over the n
locations and values x_j:

    L = sum_j w_ij x_j     W = sum_j w_ij     Q = sum_j w_ij^2
    g = (L - mean W) / (std * sqrt((n Q - W^2) / (n - 1)))

For 0/1 weights Q equals W. The score is 0.0 when it is undefined: fewer
than two locations, no spread (std = 0), or a radicand that is not positive
(an empty neighbourhood, or one that covers every location).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def getis_ord_score(L: str | Column, W: str | Column, Q: str | Column, n: str | Column,
                    mean: str | Column, std: str | Column, rel_tol: float = 0.0) -> Column:
    """G* from its parts; 0.0 where the statistic is undefined.

    ``rel_tol`` guards real-valued weights, where ``n Q - W^2`` can come out a
    hair above zero when it should be zero: the radicand must then exceed
    ``rel_tol * n * Q``.
    """
    if all(isinstance(c, str) for c in (L, W, Q, n, mean, std)):
        return _score_sql(L, W, Q, n, mean, std, rel_tol)
    L, W, Q, n, mean, std = (_col(c).cast("double") for c in (L, W, Q, n, mean, std))
    radicand = F.try_divide(n * Q - W * W, n - F.lit(1.0))
    floor = F.lit(float(rel_tol)) * n * Q if rel_tol else F.lit(0.0)
    defined = (n >= 2) & (std > 0) & (radicand > floor)
    score = F.try_divide(L - mean * W, std * F.sqrt(radicand))
    return F.when(F.coalesce(defined, F.lit(False)), score).otherwise(F.lit(0.0))


def _score_sql(L: str, W: str, Q: str, n: str, mean: str, std: str, rel_tol: float) -> Column:
    """The same expression as SQL text over named columns: one parse instead of
    one JVM call per operator when the plan is built."""
    L, W, Q, n, mean, std = (f"CAST(`{c}` AS DOUBLE)" for c in (L, W, Q, n, mean, std))
    radicand = f"try_divide({n} * {Q} - {W} * {W}, {n} - 1.0D)"
    floor = f"CAST({float(rel_tol)!r} AS DOUBLE) * {n} * {Q}" if rel_tol else "0.0D"
    defined = f"coalesce({n} >= 2 AND {std} > 0 AND {radicand} > {floor}, false)"
    score = f"try_divide({L} - {mean} * {W}, {std} * sqrt({radicand}))"
    return F.expr(f"CASE WHEN {defined} THEN {score} ELSE 0.0D END")


def z_score(x: str | Column, n: str | Column, mean: str | Column, std: str | Column) -> Column:
    """(x - mean) / std; NULL when x is NULL, fewer than 2 values exist or std = 0."""
    x, n, mean, std = (_col(c) for c in (x, n, mean, std))
    defined = x.isNotNull() & (n >= 2) & (std > 0)
    return F.when(F.coalesce(defined, F.lit(False)), F.try_divide(x - mean, std))


def density(count: str | Column, area: str | Column) -> Column:
    """count / area; NULL when the area is NULL or zero."""
    count, area = _col(count), _col(area)
    return F.when(area != 0, count.cast("double") / area.cast("double"))


def mann_kendall_z(series: str) -> Column:
    """Mann-Kendall trend score of an array of values in time order; 0.0 where they are all equal.

    Positive when later values tend to be higher. Ties lower the variance.
    """
    rises = f"""aggregate(sequence(1, size({series})), 0L, (s, i) -> s + aggregate(
        slice({series}, i, size({series})), 0L, (r, later) -> r + CAST(signum(later - {series}[i - 1]) AS BIGINT)))"""
    ties = f"""aggregate(transform(array_distinct({series}), x -> CAST(size(filter({series}, y -> y = x)) AS BIGINT)),
        0L, (v, t) -> v + t * (t - 1) * (2 * t + 5))"""
    m = f"CAST(size({series}) AS BIGINT)"
    variance = f"(({m} * ({m} - 1) * (2 * {m} + 5) - {ties}) / 18.0D)"
    return F.expr(f"coalesce(try_divide({rises} - signum({rises}), sqrt({variance})), 0.0D)")


def two_sided_p(score: str) -> Column:
    """Probability that a standard normal value lies at least as far from 0 as ``score``.

    Near 0 a power series gives it, further out a continued fraction, which
    keeps its digits where the probability is tiny.
    """
    x = f"(abs({score}) / sqrt(2.0D))"
    step = f"a.term * 2 * {x} * {x} / (2 * k + 1)"
    series = f"""aggregate(sequence(1, 80), struct(1.0D AS term, 1.0D AS total),
        (a, k) -> struct({step} AS term, a.total + {step} AS total), a -> a.total)"""
    fraction = f"aggregate(sequence(-80, -1), {x}, (f, k) -> {x} - k / 2.0D / f)"
    density = f"exp(-{x} * {x}) / sqrt(pi())"
    return F.expr(f"CASE WHEN {x} < 3 THEN 1 - 2 * {x} * {density} * {series} ELSE {density} / {fraction} END")


def wall_clock_micros(ts: str) -> Column:
    """Microseconds of a timestamp without time zone, the same in every session time zone."""
    return F.expr(f"""CAST(unix_date(CAST({ts} AS DATE)) AS BIGINT) * 86400000000L + hour({ts}) * 3600000000L
        + minute({ts}) * 60000000L + CAST(extract(SECOND FROM {ts}) * 1000000 AS BIGINT)""")
