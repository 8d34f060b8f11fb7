"""Points in named rectangles: a range join done as an equi-join.

A nested-loop join costs points x zones. Instead every zone rectangle is
listed under the grid buckets it covers, each point computes its own bucket,
and the two meet on an equi-join key, with the exact inclusive bounds as a
residual condition. Bucket sizes come in levels, ``base * 4^level``; each
zone takes the finest level at which it covers at most ``MAX_BUCKETS``
buckets, so ordinary zones all share level 0 and only a zone as large as a
country moves up. A point computes one bucket per level in use (usually one
or two), so it meets each zone at most once and needs no de-duplication.

The zone-bucket table has at most ``MAX_BUCKETS`` rows per zone. Spark
broadcasts it when its size is under the session's broadcast threshold and
falls back to a shuffled join otherwise, where adaptive execution splits hot
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.functions.cells import in_box, is_valid_position
from gridstat.functions.stats import density, z_score
from gridstat.operators.getis_ord import join_on_keys

ZONE_COLUMNS = ("zone_id", "zone_name", "min_lat", "max_lat", "min_lon", "max_lon", "area")
ZONE_GROUP = ("zone_id", "zone_name", "area")
BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")

DEFAULT_BUCKET = 0.02
LEVEL_FACTOR = 4
MAX_LEVEL = 8  # 0.02 * 4^8 degrees exceeds the whole globe
MAX_BUCKETS = 1024
NAME_KEY = "_name_key"


def has_valid_bounds():
    """True when all four bounds are present and neither axis is inverted."""
    present = F.lit(True)
    for b in BOUNDS:
        present = present & F.col(b).isNotNull() & ~F.isnan(F.col(b))
    return F.coalesce(present & (F.col("min_lat") <= F.col("max_lat"))
                      & (F.col("min_lon") <= F.col("max_lon")), F.lit(False))


def usable_zones(zones: DataFrame) -> DataFrame:
    """Distinct zone rows whose rectangle can match a point.

    Identical repeated rows act as one; rows with a NULL or inverted bound are
    left out (``validate_zones`` reports them).
    """
    return zones.select(*ZONE_COLUMNS).filter(has_valid_bounds()).distinct()


def _level_expr(base: float):
    """Finest level at which the zone covers at most ``MAX_BUCKETS`` buckets."""
    def spans(lo: str, hi: str) -> str:
        size = f"({base!r}D * power({float(LEVEL_FACTOR)!r}D, l))"
        return f"(floor({hi} / {size}) - floor({lo} / {size}) + 1)"
    fits = f"{spans('min_lat', 'max_lat')} * {spans('min_lon', 'max_lon')} <= {MAX_BUCKETS}"
    return F.expr(f"coalesce(array_min(filter(sequence(0, {MAX_LEVEL}), l -> {fits})), {MAX_LEVEL})")


def _size_expr(level_col, base: float):
    return F.lit(base) * F.pow(F.lit(float(LEVEL_FACTOR)), level_col)


def zone_buckets(zones: DataFrame, base: float = DEFAULT_BUCKET) -> DataFrame:
    """One row per (zone row, bucket it covers) at the zone's own level."""
    leveled = zones.withColumn("_level", _level_expr(base)).withColumn(
        "_size", _size_expr(F.col("_level"), base))
    return (leveled
            .withColumn("_blat", F.explode(F.sequence(F.floor(F.col("min_lat") / F.col("_size")),
                                                      F.floor(F.col("max_lat") / F.col("_size")))))
            .withColumn("_blon", F.explode(F.sequence(F.floor(F.col("min_lon") / F.col("_size")),
                                                      F.floor(F.col("max_lon") / F.col("_size")))))
            .drop("_size"))


def zone_levels(buckets: DataFrame) -> list[int]:
    """Levels used by the zone table: at most ``MAX_LEVEL + 1`` small integers."""
    return sorted(r[0] for r in buckets.select("_level").distinct().collect())


def point_buckets(points: DataFrame, lat: str, lon: str, levels: Sequence[int],
                  base: float = DEFAULT_BUCKET) -> DataFrame:
    """Each point once per zone level, with its bucket at that level."""
    keys = F.array(*[
        F.struct(F.lit(lv).alias("_level"),
                 F.floor(F.col(lat) / F.lit(base * LEVEL_FACTOR ** lv)).alias("_blat"),
                 F.floor(F.col(lon) / F.lit(base * LEVEL_FACTOR ** lv)).alias("_blon"))
        for lv in (levels or [0])])
    return points.select("*", F.inline(keys))


def join_zones(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
               zone_cols: Sequence[str] = ZONE_COLUMNS, base: float = DEFAULT_BUCKET) -> DataFrame:
    """Every (point, zone row) with the point inside the rectangle, edges inclusive.

    Points without a usable position and zone rows that cannot match are left
    out first. A point on an edge shared by two zones pairs with both; points
    and zones without a partner give no row. Output: the point's columns plus
    ``zone_cols`` (any zone column, or ``NAME_KEY``, a 64-bit hash of the name).
    """
    zb = zone_buckets(usable_zones(zones).withColumn(NAME_KEY, F.xxhash64("zone_name")), base)
    levels = zone_levels(zb)
    pts = point_buckets(points.filter(is_valid_position(lat, lon)), lat, lon, levels, base)
    renamed = zb.select("_level", "_blat", "_blon",
                        *[F.col(c).alias(f"_z_{c}") for c in (*ZONE_COLUMNS, NAME_KEY)])
    joined = pts.join(renamed, ["_level", "_blat", "_blon"]).filter(
        in_box(F.col(lat), F.col(lon), F.col("_z_min_lat"), F.col("_z_max_lat"),
               F.col("_z_min_lon"), F.col("_z_max_lon")))
    point_cols = [c for c in points.columns]
    return joined.select(*point_cols, *[F.col(f"_z_{c}").alias(c) for c in zone_cols])


def with_zone_ids(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                  out: str = "zone_ids", base: float = DEFAULT_BUCKET) -> DataFrame:
    """Add the distinct ids of the zones containing each valid point, an empty array if none does.

    Each bucket carries its rectangles as one array, and every zone level is
    one left join on the bucket, so a point stays one row however many zones
    contain it. Points without a usable position are dropped.
    """
    zb = zone_buckets(usable_zones(zones), base)
    found = points.filter(is_valid_position(lat, lon))
    ids = [F.array().cast("array<bigint>")]
    for lv in zone_levels(zb):
        size = F.lit(base * LEVEL_FACTOR ** lv)
        b_lat, b_lon, rectangles = f"_{out}_lat{lv}", f"_{out}_lon{lv}", f"_{out}_in{lv}"
        listed = zb.filter(F.col("_level") == lv).groupBy(F.col("_blat").alias(b_lat), F.col("_blon").alias(b_lon)).agg(
            F.collect_list(F.struct("zone_id", *BOUNDS)).alias(rectangles))
        found = found.join(listed, (F.floor(F.col(lat) / size) == F.col(b_lat))
                           & (F.floor(F.col(lon) / size) == F.col(b_lon)), "left")
        around = F.filter(F.coalesce(rectangles, F.array()),
                          lambda z: in_box(F.col(lat), F.col(lon), *[z[bound] for bound in BOUNDS]))
        ids.append(F.transform(around, lambda z: z["zone_id"]))
    return found.select(*points.columns, F.array_distinct(F.concat(*ids)).alias(out))


def unmatched(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
              base: float = DEFAULT_BUCKET) -> DataFrame:
    """Valid points inside no usable zone rectangle.

    One left anti join per zone level, chained: a point is unmatched when no
    level has a zone containing it. Each join only removes rows, so the points
    are scanned once and never multiplied.
    """
    zb = zone_buckets(usable_zones(zones), base)
    levels = zone_levels(zb)
    out = points.filter(is_valid_position(lat, lon))
    for lv in levels:
        size = base * LEVEL_FACTOR ** lv
        zl = zb.filter(F.col("_level") == lv).select(
            F.col("_blat").alias("_zb_lat"), F.col("_blon").alias("_zb_lon"),
            *[F.col(c).alias(f"_z_{c}") for c in BOUNDS])
        cond = ((F.floor(out[lat] / F.lit(size)) == zl["_zb_lat"])
                & (F.floor(out[lon] / F.lit(size)) == zl["_zb_lon"])
                & in_box(out[lat], out[lon], zl["_z_min_lat"], zl["_z_max_lat"],
                         zl["_z_min_lon"], zl["_z_max_lon"]))
        out = out.join(zl, cond, "left_anti")
    return out


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from each zone to each zone, and their share of all trips starting in the first.

    A trip counts once for every pair of a zone it starts in and a zone it
    ends in. It also counts once towards no zone (NULL), which gives the
    total of its start zone in the same pass.
    """
    ends = with_zone_ids(trips.select("start_lat", "start_lon", "end_lat", "end_lon"), zones, out="from_ids")
    ends = with_zone_ids(ends, zones, "end_lat", "end_lon", out="to_ids")
    pairs = ends.select(F.explode("from_ids").alias("from_zone_id"), "to_ids").select(
        "from_zone_id", F.explode(F.concat(F.array(F.lit(None).cast("long")), "to_ids")).alias("to_zone_id"))
    counts = pairs.groupBy("from_zone_id", "to_zone_id").agg(F.count(F.lit(1)).alias("trips"))
    started = F.max(F.when(F.col("to_zone_id").isNull(), F.col("trips"))).over(Window.partitionBy("from_zone_id"))
    return (counts.withColumn("share", F.col("trips") / started).filter(F.col("to_zone_id").isNotNull())
            .select("from_zone_id", "to_zone_id", "trips", "share"))


def count_zones(matches: DataFrame, by: Sequence[str] = (),
                group: Sequence[str] = ZONE_GROUP) -> DataFrame:
    """Matches per zone group (per ``by``); only groups with a match appear."""
    return matches.groupBy(*by, *group).agg(F.count(F.lit(1)).alias("count"))


def match_counts(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon",
                 by: Sequence[str] = (), base: float = DEFAULT_BUCKET) -> DataFrame:
    """Matches per zone group (zone_id, zone_name, area) and ``by`` columns.

    The join and the count carry fixed-width keys only - the zone id, the
    area and a 64-bit hash of the name - and the names are attached to the
    small counted result afterwards, which keeps string handling out of the
    per-point work. Two names of one zone id and area would have to share a
    64-bit hash to be confused.
    """
    keys = ("zone_id", "area", NAME_KEY)
    matches = join_zones(points.select(lat, lon, *by), zones, lat, lon, zone_cols=keys, base=base)
    counts = matches.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("count"))
    groups = (zones.select(*ZONE_GROUP).distinct().withColumn(NAME_KEY, F.xxhash64("zone_name"))
              .select(*[F.col(k).alias(f"_g{k}") for k in keys], F.col("zone_name")))
    cond = None
    for k in keys:
        term = counts[k].eqNullSafe(groups[f"_g{k}"])
        cond = term if cond is None else cond & term
    return counts.join(groups, cond).select(*by, "zone_id", "zone_name", "area", "count")


def with_density(df: DataFrame) -> DataFrame:
    """Add ``density`` = count / area (NULL for a NULL or zero area)."""
    return df.withColumn("density", density("count", "area"))


def with_z_score(df: DataFrame, value: str = "density", by: Sequence[str] = (),
                 out: str = "z_score") -> DataFrame:
    """Population z-score of ``value`` over the non-null values (per ``by``)."""
    moments = df.groupBy(*by).agg(F.count(value).alias("_n"), F.avg(value).alias("_mean"),
                                  F.stddev_pop(value).alias("_std"))
    if by:
        joined = join_on_keys(df, moments, by)
    else:
        m = moments.select(F.struct("_n", "_mean", "_std").alias("m")).scalar()
        joined = df.select("*", m.getField("_n").alias("_n"), m.getField("_mean").alias("_mean"),
                           m.getField("_std").alias("_std"))
    return joined.withColumn(out, z_score(value, "_n", "_mean", "_std")).drop("_n", "_mean", "_std")


def zone_overlaps(zones: DataFrame, base: float = DEFAULT_BUCKET) -> DataFrame:
    """Unordered pairs of distinct usable zone rows whose closed rectangles meet.

    Both rows of a candidate pair are listed under the buckets of the coarser
    of their two levels, so pairs meet on an equi-join key; a pair sharing
    several buckets is kept once. ``touching`` is true when the shared region
    has zero area.
    """
    zb = zone_buckets(usable_zones(zones), base)
    levels = zone_levels(zb)
    rows = usable_zones(zones).withColumn("_level", _level_expr(base))
    order = F.struct(*[F.col(c) for c in ("zone_id", "zone_name", "min_lat", "min_lon",
                                         "max_lat", "max_lon", "area")])
    rows = rows.withColumn("_order", order)
    # Every row is listed at its own level and at each coarser level in use.
    cover = rows.select("*", F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("_at")).filter(
        F.col("_at") >= F.col("_level"))
    size = _size_expr(F.col("_at"), base)
    cover = (cover
             .withColumn("_blat", F.explode(F.sequence(F.floor(F.col("min_lat") / size),
                                                       F.floor(F.col("max_lat") / size))))
             .withColumn("_blon", F.explode(F.sequence(F.floor(F.col("min_lon") / size),
                                                       F.floor(F.col("max_lon") / size)))))
    native = cover.filter(F.col("_at") == F.col("_level"))
    a = cover.select(*[F.col(c).alias(f"a_{c}") for c in (*ZONE_COLUMNS, "_order", "_at", "_blat", "_blon",
                                                          "_level")])
    b = native.select(*[F.col(c).alias(f"b_{c}") for c in (*ZONE_COLUMNS, "_order", "_at", "_blat", "_blon",
                                                           "_level")])
    pairs = a.join(b, (F.col("a__at") == F.col("b__at")) & (F.col("a__blat") == F.col("b__blat"))
                   & (F.col("a__blon") == F.col("b__blon")))
    lo_lat = F.greatest("a_min_lat", "b_min_lat")
    hi_lat = F.least("a_max_lat", "b_max_lat")
    lo_lon = F.greatest("a_min_lon", "b_min_lon")
    hi_lon = F.least("a_max_lon", "b_max_lon")
    meets = (pairs.filter((F.col("a__order") != F.col("b__order"))
                          & (F.col("a__level") <= F.col("b__level"))
                          & (lo_lat <= hi_lat) & (lo_lon <= hi_lon))
             .select(F.least("a__order", "b__order").alias("lo"),
                     F.greatest("a__order", "b__order").alias("hi"),
                     ((hi_lat - lo_lat == 0) | (hi_lon - lo_lon == 0)).alias("touching"))
             .distinct())
    return meets.select(F.col("lo.zone_id").alias("zone_id_a"), F.col("lo.zone_name").alias("zone_name_a"),
                        F.col("hi.zone_id").alias("zone_id_b"), F.col("hi.zone_name").alias("zone_name_b"),
                        "touching")
