"""The nearest zone of points that lie in none.

Zones are looked for in growing distances, not point by point but for the small
squares that the points fall into. A square is settled once every zone that may
be nearest to any place in it is known. Its points then compare only those, most
often a handful.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.operators.zones import BOUNDS, join_zones, usable_zones
from gridstat.plans.workspace import ensure_checkpoint_dir

EARTH_RADIUS = 6371.0
SQUARE = 0.01
#: Distances to search, in degrees; the last one reaches around the globe.
REACHES = (0.25, 1.0, 4.0, 16.0, 64.0, 181.0)
KM_PER_DEGREE = EARTH_RADIUS * 3.141592653589793 / 180
#: How much the distance to a zone can change between the middle of a square and any place in it.
SLACK = 2 * 2 ** 0.5 * KM_PER_DEGREE * SQUARE / 2


def distance_to_box(lat: str, lon: str, box: str = "") -> str:
    """SQL for the great-circle distance in km to the point of a rectangle whose latitude and longitude are nearest."""
    near_lat = f"greatest({box}min_lat, least({box}max_lat, {lat}))"
    near_lon = f"greatest({box}min_lon, least({box}max_lon, {lon}))"
    half = (f"pow(sin(radians({near_lat} - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians({near_lat})) "
            f"* pow(sin(radians({near_lon} - {lon}) / 2), 2)")
    return f"{2 * EARTH_RADIUS}D * asin(least(1.0D, sqrt({half})))"


def _widened(boxes: DataFrame, reach: float) -> DataFrame:
    """The rectangles with all places within ``reach`` degrees of them, as zones named by ``zone_id``.

    A degree of longitude grows short towards the poles, so rectangles widen more there.
    """
    furthest = F.greatest(F.abs(F.col("min_lat") - reach), F.abs(F.col("max_lat") + reach))
    across = F.when(furthest + reach < 90, F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(furthest))))).otherwise(360.0)
    turned = F.explode(F.array(*[F.lit(x) for x in (-360.0, 0.0, 360.0)]))
    wide = boxes.select("box", (F.col("min_lat") - reach).alias("min_lat"), (F.col("max_lat") + reach).alias("max_lat"),
                        "min_lon", "max_lon", across.alias("across"), turned.alias("turn"))
    west, east = F.col("min_lon") - F.col("across") + F.col("turn"), F.col("max_lon") + F.col("across") + F.col("turn")
    return (wide.select(F.col("box").alias("zone_id"), F.lit(None).cast("string").alias("zone_name"), "min_lat", "max_lat",
                        F.greatest(west, F.lit(-181.0)).alias("min_lon"), F.least(east, F.lit(181.0)).alias("max_lon"),
                        F.lit(None).cast("int").alias("area")).where("min_lon <= max_lon"))


def with_nearest_zone(points: DataFrame, zones: DataFrame, lat: str = "start_lat", lon: str = "start_lon") -> DataFrame:
    """Add ``zone_id`` and ``distance_km`` (to 6 decimals) of the zone row nearest to each point; among equals the smallest id.

    Both are NULL without any usable zone row. Positions must lie on the globe.
    """
    ensure_checkpoint_dir(points.sparkSession)
    boxes = (usable_zones(zones).groupBy(*BOUNDS).agg(F.min("zone_id").alias("zone_id"))
             .withColumn("box", F.xxhash64(*BOUNDS)).checkpoint())
    y, x = F.floor(F.col(lat) / SQUARE).cast("int").alias("_y"), F.floor(F.col(lon) / SQUARE).cast("int").alias("_x")
    open_squares = (points.select(y, x).distinct()
                    .withColumns({"lat": (F.col("_y") + 0.5) * SQUARE, "lon": (F.col("_x") + 0.5) * SQUARE}).checkpoint())
    settled = []
    for reach in REACHES if not boxes.isEmpty() else ():
        found = (join_zones(open_squares, _widened(boxes, reach), "lat", "lon", zone_cols=("zone_id",)).distinct()
                 .withColumnRenamed("zone_id", "box").join(boxes, "box").withColumn("km", F.expr(distance_to_box("lat", "lon"))))
        nearby = found.groupBy("_y", "_x").agg(F.min("km").alias("least"), F.collect_list(
            F.struct("km", "zone_id", *BOUNDS)).alias("zones")).withColumn("within", F.col("least") + 2 * SLACK)
        if reach != REACHES[-1]:
            nearby = nearby.where(F.col("within") <= KM_PER_DEGREE * reach)
        settled.append(nearby.select("_y", "_x", F.expr("filter(zones, z -> z.km <= within)").alias("zones")).checkpoint())
        open_squares = open_squares.join(settled[-1], ["_y", "_x"], "left_anti").checkpoint()
        if open_squares.isEmpty():
            break
    if not settled:
        return points.select("*", F.lit(None).cast("long").alias("zone_id"), F.lit(None).cast("double").alias("distance_km"))

    candidates = reduce(DataFrame.unionByName, settled)
    placed = points.select("*", y, x).join(candidates, ["_y", "_x"])
    distance = distance_to_box(f"`{lat}`", f"`{lon}`", "z.")
    nearest = F.expr(f"array_min(transform(zones, z -> struct(round({distance}, 6) AS km, z.zone_id AS zone_id)))")
    return placed.withColumn("_nearest", nearest).select(*points.columns, F.col("_nearest.zone_id").alias("zone_id"),
                                                         F.col("_nearest.km").alias("distance_km"))
