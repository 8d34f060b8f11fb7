"""Counting points in zones with real outlines: polygons of any shape, with holes.

Positions and corners are whole numbers of some small unit, so the test of a
point against an edge is exact. Each outline is listed under the grid buckets
it reaches. Buckets that no edge touches lie wholly inside or outside, and
points there need no test; in the others a point is tested against the edges
near and east of its bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.operators.zones import LEVEL_FACTOR, zone_buckets, zone_levels


def _crossed(edges: str, lat: str, lon: str) -> str:
    """SQL telling whether a ray to the east crosses an odd number of edges; edges go north."""
    return (f"size(filter({edges}, e -> e.south <= {lat} AND {lat} < e.north AND "
            f"({lon} - e.south_lon) * (e.north - e.south) < ({lat} - e.south) * (e.north_lon - e.south_lon))) % 2 = 1")


def _on_edge(edges: str, lat: str, lon: str) -> str:
    return (f"exists({edges}, e -> {lat} BETWEEN e.south AND e.north AND {lon} BETWEEN least(e.south_lon, e.north_lon) AND "
            f"greatest(e.south_lon, e.north_lon) AND "
            f"({lon} - e.south_lon) * (e.north - e.south) = ({lat} - e.south) * (e.north_lon - e.south_lon))")


def outline_buckets(outlines: DataFrame, bucket: float) -> DataFrame:
    """One row per outline and bucket that it reaches: ``zone_id``, the edges to test, none where all points are inside."""
    edges = F.expr("""flatten(transform(rings, r -> transform(r, (a, i) -> transform(array(r[(i + 1) % size(r)]), b -> IF(a.lat <= b.lat,
        struct(a.lat AS south, a.lon AS south_lon, b.lat AS north, b.lon AS north_lon),
        struct(b.lat AS south, b.lon AS south_lon, a.lat AS north, a.lon AS north_lon)))[0])))""")
    corners = outlines.select("zone_id", edges.alias("edges")).where("size(edges) > 0").distinct()
    bounds = corners.select("*", *[F.expr(f"CAST({agg}(transform(edges, e -> {value})) AS DOUBLE)").alias(name) for name, agg, value in (
        ("min_lat", "array_min", "e.south"), ("max_lat", "array_max", "e.north"),
        ("min_lon", "array_min", "least(e.south_lon, e.north_lon)"), ("max_lon", "array_max", "greatest(e.south_lon, e.north_lon)"))])
    size = F.lit(bucket) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    listed = zone_buckets(bounds, bucket).select(
        "zone_id", "_level", "_blat", "_blon", "edges", *[(F.floor(F.col(c) * size) + shift).cast("long").alias(name) for c, shift, name in (
            ("_blat", -1, "south"), ("_blon", -1, "west"))], F.ceil(size).cast("long").alias("side"))
    # One unit more on every side, so that rounding leaves no point of the bucket out.
    row = "e.north >= south AND e.south <= south + side + 2"
    east = F.expr(f"filter(edges, e -> {row} AND greatest(e.south_lon, e.north_lon) >= west)")
    touched = F.expr(f"exists(near, e -> least(e.south_lon, e.north_lon) <= west + side + 2)")
    middle = _crossed("near", "(south + side DIV 2)", "(west + side DIV 2)")
    return (listed.withColumn("near", east).withColumn("touched", touched).where(F.col("touched") | F.expr(middle))
            .select("zone_id", "_level", "_blat", "_blon", F.when(F.col("touched"), F.col("near")).alias("edges")))


def count_in_outlines(points: DataFrame, outlines: DataFrame, bucket: float) -> DataFrame:
    """``zone_id`` and ``points`` of every zone with an outline; edges belong to the zone.

    ``points`` has ``lat`` and ``lon`` as whole numbers, and ``outlines`` has ``zone_id`` and ``rings``
    (arrays of corners with ``lat`` and ``lon`` in the same unit); a ring inside another one is a
    hole. A zone may have several outlines, and a point in more than one of them
    counts once. ``bucket`` is the side of the finest buckets. Products of a zone's
    height and width must fit 63 bits.
    """
    buckets = outline_buckets(outlines, bucket)
    # Equal positions are tested once.
    found = points.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("times"))
    inside = []
    for level in zone_levels(buckets):
        size = F.lit(bucket * LEVEL_FACTOR ** level)
        y, x, zones = f"_y{level}", f"_x{level}", f"_zones{level}"
        listed = buckets.where(F.col("_level") == level).groupBy(F.col("_blat").alias(y), F.col("_blon").alias(x)).agg(
            F.collect_list(F.struct("zone_id", "edges")).alias(zones))
        found = found.join(listed, (F.floor(F.col("lat") / size) == F.col(y)) & (F.floor(F.col("lon") / size) == F.col(x)), "left")
        tested = f"z.edges IS NULL OR {_on_edge('z.edges', 'lat', 'lon')} OR {_crossed('z.edges', 'lat', 'lon')}"
        inside.append(F.expr(f"transform(filter(coalesce({zones}, array()), z -> {tested}), z -> z.zone_id)"))
    every = outlines.where("size(flatten(rings)) > 0").select("zone_id").distinct()
    if not inside:
        return every.select("zone_id", F.lit(0).cast("long").alias("points"))
    counts = (found.select("times", F.explode(F.array_distinct(F.concat(*inside))).alias("zone_id"))
              .groupBy("zone_id").agg(F.sum("times").alias("points")))
    return every.join(counts, "zone_id", "left").select("zone_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"))
