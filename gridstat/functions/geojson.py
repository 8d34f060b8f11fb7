"""GeoJSON structs built with Spark expressions.

A feature is ``{type: 'Feature', geometry: {type: 'Point', coordinates:
[longitude, latitude]}, properties: {count, g_score}}``; GeoJSON puts the
longitude first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstat.functions.cells import DEFAULT_CELL_SIZE, cell_corner


def point_feature(cell_lat: str | Column = "cell_lat", cell_lon: str | Column = "cell_lon",
                  count: str | Column = "count", g_score: str | Column = "g_score",
                  cell_size: float = DEFAULT_CELL_SIZE) -> Column:
    """One Point feature per cell, positioned at the cell corner."""
    count = F.col(count) if isinstance(count, str) else count
    g_score = F.col(g_score) if isinstance(g_score, str) else g_score
    geometry = F.struct(
        F.lit("Point").alias("type"),
        F.array(cell_corner(cell_lon, cell_size), cell_corner(cell_lat, cell_size)).alias("coordinates"),
    )
    properties = F.struct(count.cast("long").alias("count"), g_score.cast("double").alias("g_score"))
    return F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                    properties.alias("properties"))


FEATURE_DDL = ("struct<type:string,geometry:struct<type:string,coordinates:array<double>>,"
               "properties:struct<count:bigint,g_score:double>>")

COLLECTION_DDL = f"struct<type:string,features:array<{FEATURE_DDL}>>"
