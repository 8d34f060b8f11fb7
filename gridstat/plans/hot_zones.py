"""Hot zones: which named rectangles hold the most points per unit of area?

Points are matched to zone rectangles (``operators.zones.join_zones``),
counted per zone group (zone_id, zone_name, area), divided by the supplied
area and z-scored. Zone groups are few, so ranking them all is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.functions.formatting import fixed
from gridstat.operators.ranking import rank_by
from gridstat.operators.zones import ZONE_COLUMNS, ZONE_GROUP, match_counts, with_density, with_z_score

SIGNIFICANCE = 1.96
ZONE_KEYS = ("zone_id", "zone_name", "area")
HOT_ZONE_COLUMNS = ("zone_id", "zone_name", "area", "count", "density", "z_score")


def zone_counts(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                by: Sequence[F.Column | str] = ()) -> DataFrame:
    """Matches per zone group (and per ``by`` column, e.g. a pickup day)."""
    slim = points.select(lat, lon, *by)
    return match_counts(slim, zones, lat, lon, by=slim.columns[2:])


def score_zones(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add density and its population z-score (per ``by`` group)."""
    return with_z_score(with_density(counts), "density", by)


def hot_zones(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
              k: int | None = None) -> DataFrame:
    """Scored zone groups ranked densest first (density to 6 decimals, then keys)."""
    scored = score_zones(zone_counts(points, zones, lat, lon))
    return rank_by(scored, "density", ("zone_id", "zone_name", "area"), k).select(
        *HOT_ZONE_COLUMNS, F.col("rank").cast("int").alias("rank"))


def zones_by_z_score(scored: DataFrame) -> DataFrame:
    """Scored zones ranked by z-score (NULL last), then zone_id, zone_name."""
    return rank_by(scored, "z_score", ("zone_id", "zone_name", "area")).select(
        *HOT_ZONE_COLUMNS, F.col("rank").cast("int").alias("rank"))


def flag_hot(df: DataFrame, score: str = "z_score", threshold: float = SIGNIFICANCE,
             out: str = "is_hot") -> DataFrame:
    """``is_hot``: score strictly above ``threshold``; NULL scores are not hot."""
    return df.withColumn(out, F.coalesce(F.col(score) > F.lit(threshold), F.lit(False)))


def zone_counts_with_empty(points: DataFrame, zones: DataFrame, lat: str = "start_lat",
                           lon: str = "start_lon") -> DataFrame:
    """Counts for every distinct zone group of the file, zero where nothing matched."""
    groups = zones.select(*ZONE_GROUP).distinct()
    return _left_null_safe(groups, zone_counts(points, zones, lat, lon))


def _left_null_safe(groups: DataFrame, counts: DataFrame) -> DataFrame:
    c = counts.select(*[F.col(k).alias(f"_c_{k}") for k in ZONE_GROUP], F.col("count").alias("_count"))
    cond = None
    for k in ZONE_GROUP:
        term = groups[k].eqNullSafe(c[f"_c_{k}"])
        cond = term if cond is None else cond & term
    return groups.join(c, cond, "left").select(
        *ZONE_GROUP, F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("count"))


def zone_layer(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Scored zones with their rectangles, hot flag and popup label.

    A zone group with two rectangles gives two rows.
    """
    rects = zones.select(*ZONE_COLUMNS).distinct()
    s = scored.select(*[F.col(k).alias(f"_s_{k}") for k in ZONE_GROUP], "z_score")
    cond = None
    for k in ZONE_GROUP:
        term = rects[k].eqNullSafe(s[f"_s_{k}"])
        cond = term if cond is None else cond & term
    joined = flag_hot(s.join(rects, cond), "z_score")
    label = F.when(F.col("z_score").isNotNull(),
                   F.concat(F.lit("Zone "), F.col("zone_id").cast("string"), F.lit(": Z-score = "),
                            fixed("z_score", 2)))
    return joined.select("zone_id", "zone_name", "min_lat", "max_lat", "min_lon", "max_lon",
                         "z_score", "is_hot", label.alias("label"))
