"""Data checks for trip records and zone files.

The trip checks read the table once. Repeated rows are found by grouping on a
128-bit hash of the whole row, so only hashes and failed checks are shuffled;
Spark pre-aggregates them on the map side, so a record delivered many times
never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.functions.cells import is_finite

POSITION_REASONS = ("null_position", "non_finite_position", "zero_position", "out_of_range")
USABLE = "usable"
TRIP_CHECKS = ("null_position", "non_finite_position", "zero_position", "out_of_range",
               "repeated_row", "late_row", "dropoff_before_pickup")
ZONE_PROBLEMS = ("null_bounds", "inverted_bounds", "bad_area", "null_name", "repeated_row",
                 "reused_id")


def _position_tests(lat: str, lon: str) -> dict[str, Column]:
    la, lo = F.col(lat), F.col(lon)
    both_present = la.isNotNull() & lo.isNotNull()
    both_finite = is_finite(la) & is_finite(lo)
    zero = both_finite & (la == 0) & (lo == 0)
    return {
        "null_position": la.isNull() | lo.isNull(),
        "non_finite_position": both_present & ~both_finite,
        "zero_position": zero,
        "out_of_range": both_finite & ~zero & ((F.abs(la) > 90) | (F.abs(lo) > 180)),
    }


def position_reason(lat: str = "start_lat", lon: str = "start_lon") -> Column:
    """First reason a position is unusable, or NULL when it is usable."""
    tests = _position_tests(lat, lon)
    expr = None
    for reason in POSITION_REASONS:
        expr = (F.when(tests[reason], F.lit(reason)) if expr is None
                else expr.when(tests[reason], F.lit(reason)))
    return expr


def with_reason(trips: DataFrame, lat: str = "start_lat", lon: str = "start_lon") -> DataFrame:
    """Add ``reason``: the first check a row's position fails, or ``USABLE``."""
    return trips.withColumn("reason", F.coalesce(position_reason(lat, lon), F.lit(USABLE)))


def pickup_month(ts: str = "pickup_ts") -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(F.col(ts), "yyyy-MM")


def months_between_labels(later: Column, earlier: Column) -> Column:
    """Whole months from one 'YYYY-MM' label to another."""
    def index(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    return index(later) - index(earlier)


def late_rows(trips: DataFrame) -> DataFrame:
    """Rows delivered in a later month's file than their pickup month."""
    month = pickup_month("pickup_ts")
    return (trips.filter(F.col("file_month") > month)
            .select("trip_id", "pickup_ts", "file_month",
                    months_between_labels(F.col("file_month"), month).cast("int").alias("months_late")))


def dedupe_rows(trips: DataFrame) -> DataFrame:
    """One row per distinct record (all columns compared) with ``copies``.

    NULL equals NULL and NaN equals NaN, as in any Spark grouping.
    """
    return trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of the whole row, equal for equal rows.

    Spark's hash passes over NULLs, so which columns are NULL is hashed too, as bits.
    """
    is_null = [F.when(F.col(f"`{c}`").isNull(), F.lit(1 << (i % 62)).cast("long")).otherwise(F.lit(0).cast("long"))
               for i, c in enumerate(df.columns)]
    nulls = [sum(is_null[i + 1:i + 62], is_null[i]) for i in range(0, len(is_null), 62)]
    content = [F.col(f"`{c}`") for c in df.columns]
    return [F.xxhash64(*nulls, *content).alias("hash_1"), F.xxhash64(F.lit(1), *content, *nulls).alias("hash_2")]


def trip_quality(trips: DataFrame, lat: str = "start_lat", lon: str = "start_lon") -> DataFrame:
    """One row per check (all seven, always): trips rows failing it."""
    tests = _position_tests(lat, lon)
    row_checks = {
        **tests,
        "late_row": F.coalesce(F.col("file_month") > pickup_month("pickup_ts"), F.lit(False)),
        "dropoff_before_pickup": F.coalesce(F.col("dropoff_ts") < F.col("pickup_ts"), F.lit(False)),
    }
    # One bit per check; equal rows fail the same ones.
    failed = sum((F.when(test, F.lit(1 << bit)).otherwise(0) for bit, test in enumerate(row_checks.values())), F.lit(0))
    distinct = trips.groupBy(*row_hashes(trips)).agg(F.count(F.lit(1)).alias("copies"), F.max(failed).alias("failed"))
    both = distinct.agg(
        *[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << bit)) != 0, F.col("copies"))), F.lit(0)).alias(name)
          for bit, name in enumerate(row_checks)],
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"))
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                      for c in TRIP_CHECKS])
    return both.select(F.inline(pairs))


def zone_problems(zones: DataFrame) -> DataFrame:
    """One row per distinct (zone_id, problem) found in the zone table."""
    bounds = [F.col(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")]
    null_bounds = F.lit(False)
    for b in bounds:
        null_bounds = null_bounds | b.isNull()
    inverted = F.coalesce((F.col("min_lat") > F.col("max_lat")) | (F.col("min_lon") > F.col("max_lon")),
                          F.lit(False))
    bad_area = F.col("area").isNull() | (F.col("area") <= 0)
    row_level = F.array_compact(F.array(
        F.when(null_bounds, F.lit("null_bounds")),
        F.when(inverted, F.lit("inverted_bounds")),
        F.when(bad_area, F.lit("bad_area")),
        F.when(F.col("zone_name").isNull(), F.lit("null_name"))))
    per_row = zones.select("zone_id", F.explode(row_level).alias("problem"))
    cols = zones.columns
    repeated = (zones.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1)
                .select("zone_id", F.lit("repeated_row").alias("problem")))
    reused = (zones.select(*cols).distinct().groupBy("zone_id").agg(F.count(F.lit(1)).alias("_k"))
              .filter(F.col("_k") > 1).select("zone_id", F.lit("reused_id").alias("problem")))
    return per_row.unionByName(repeated).unionByName(reused).distinct()


def weight_problems(weights: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per distinct (zone_id, neighbor_zone_id, problem) found in the zone weights; NaN counts as NULL."""
    pair = ["zone_id", "neighbor_zone_id"]
    given = weights.select(*pair, F.when(~F.isnan("weight"), F.col("weight")).alias("weight"))
    # -0.0 and 0.0 are one weight.
    counted = given.groupBy(*pair, (F.col("weight") + F.lit(0.0)).alias("weight")).agg(F.count(F.lit(1)).alias("copies"))
    pairs = counted.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("weights"), F.max("copies").alias("copies"), F.min("weight").alias("least"),
        F.bool_or(F.col("weight").isNull()).alias("has_null"),
        F.coalesce(F.bool_or(F.col("weight") == 0), F.lit(False)).alias("has_zero"))
    known = zones.select(F.col("zone_id").alias("known_id")).distinct()
    for column in pair:
        known_column = known.select(F.col("known_id").alias(f"known_{column}"))
        pairs = pairs.join(known_column, F.col(column) == F.col(f"known_{column}"), "left")
    problems = F.array_compact(F.array(
        F.when(F.col("zone_id") == F.col("neighbor_zone_id"), "self_link"),
        F.when(F.col("known_zone_id").isNull() | F.col("known_neighbor_zone_id").isNull(), "unknown_zone"),
        F.when(F.col("has_null"), "null_weight"),
        F.when(F.col("has_zero"), "zero_weight"),
        F.when(F.col("least") < 0, "negative_weight"),
        F.when(F.col("copies") > 1, "repeated_row"),
        F.when(F.col("weights") > 1, "conflicting_weights")))
    return pairs.select(*pair, F.explode(problems).alias("problem"))
