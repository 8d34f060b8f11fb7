"""The batch job that writes every result, and the readers for its outputs.

``full_run`` computes the hot cells and hot zones once each, writes them to
an output folder (hot-cells CSV, GeoJSON, hot-zones CSV and, on request,
the map layers), then builds the GeoJSON and the run summary from the
written files. Reading the written top-k back cuts the lineage: nothing is
computed twice from the raw points, and the small results survive the loss
of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstat.functions.geojson import point_feature
from gridstat.operators.reports import CELL_LAYER_COLUMNS, cell_layer, summarize_cells, zone_report
from gridstat.plans.hot_cells import CELL_KEYS, hot_cells
from gridstat.plans.hot_zones import HOT_ZONE_COLUMNS, hot_zones, zone_layer
from gridstat.sinks.files import (CSV_OPTIONS, read_csv, read_feature_collection, with_line_numbers,
                                  write_feature_collection, write_ranked_csv)
from gridstat.sources.trips import read_points
from gridstat.sources.zones import read_zones

HOT_CELLS_FILE = "hot_cells.csv"
HOT_ZONES_FILE = "hot_zones.csv"
GEOJSON_FILE = "hotspots.geojson"
CELL_LAYER_FILE = "cell_layer.csv"
ZONE_LAYER_FILE = "zone_layer.csv"

HOT_CELLS_SCHEMA = T.StructType([
    T.StructField("cell_lat", T.IntegerType()),
    T.StructField("cell_lon", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("g_score", T.DoubleType()),
])

HOT_ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("area", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])

RUN_SUMMARY_COLUMNS = ("hot_cells", "zones", "total_count", "min_g", "max_g", "mean_g",
                       "min_count", "max_count", "mean_count")


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def write_hot_cells(cells: DataFrame, out_dir: str) -> str:
    """Hot-cells CSV: header ``cell_lat,cell_lon,count,g_score``, rows in rank order."""
    path = _path(out_dir, HOT_CELLS_FILE)
    write_ranked_csv(cells, path, ["rank"], [*CELL_KEYS, "count", "g_score"])
    return path


def write_hot_zones(zones: DataFrame, out_dir: str) -> str:
    """Hot-zones CSV, densest first; a header-only file when no zone matched."""
    path = _path(out_dir, HOT_ZONES_FILE)
    write_ranked_csv(zones, path, ["rank"], list(HOT_ZONE_COLUMNS))
    return path


def read_hot_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved hot cells with ``line_no`` (equal to the rank)."""
    raw = read_csv(spark, _path(out_dir, HOT_CELLS_FILE), HOT_CELLS_SCHEMA, HOT_CELLS_FILE)
    return with_line_numbers(raw)


def read_hot_zones(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved hot zones with ``line_no``; a header-only file gives no rows."""
    raw = read_csv(spark, _path(out_dir, HOT_ZONES_FILE), HOT_ZONES_SCHEMA, HOT_ZONES_FILE)
    return with_line_numbers(raw)


def read_results(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both saved results, typed; a missing file raises naming it."""
    return read_hot_cells(spark, out_dir).drop("line_no"), read_hot_zones(spark, out_dir).drop("line_no")


def write_geojson(saved_cells: DataFrame, out_dir: str, cell_size: float = 0.01) -> str:
    """One FeatureCollection of the saved cells in rank (line) order."""
    path = _path(out_dir, GEOJSON_FILE)
    feats = saved_cells.select(F.col("line_no").alias("rank"),
                               point_feature("cell_lat", "cell_lon", "count", "g_score",
                                             cell_size).alias("feature"))
    write_feature_collection(feats, path, order_by="rank")
    return path


def read_geojson(spark: SparkSession, out_dir: str) -> DataFrame:
    """The saved collection's features: position, lon, lat, count, g_score."""
    feats = read_feature_collection(spark, _path(out_dir, GEOJSON_FILE))
    return feats.select("position",
                        F.col("feature.geometry.coordinates")[0].alias("lon"),
                        F.col("feature.geometry.coordinates")[1].alias("lat"),
                        F.col("feature.properties.count").alias("count"),
                        F.col("feature.properties.g_score").alias("g_score"))


def print_unusable_zones(zones: DataFrame) -> None:
    """Print how many zone rows match nothing because of NULL or inverted bounds.

    One aggregate row reaches the driver; ``validate_zones`` lists the rows.
    """
    bounds = [F.col(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")]
    null_bounds = bounds[0].isNull() | bounds[1].isNull() | bounds[2].isNull() | bounds[3].isNull()
    inverted = ~null_bounds & ((F.col("min_lat") > F.col("max_lat")) | (F.col("min_lon") > F.col("max_lon")))
    row = zones.agg(F.count_if(null_bounds).alias("null_bounds"), F.count_if(inverted).alias("inverted")).first()
    if row["null_bounds"] or row["inverted"]:
        print(f"{row['null_bounds']} zone row(s) with NULL bounds and {row['inverted']} with inverted bounds "
              "match no point (validate_zones lists them)")


def print_zone_report(ranked_zones: DataFrame, k: int = 5) -> None:
    """Print the top-``k`` zone report (at most ``k`` rows reach the driver)."""
    print(f"Top {k} hot zones (pickups, pickups per unit of area, z-score)")
    for row in zone_report(ranked_zones, k).orderBy("rank").collect():
        print(f"{row['rank']:>3}  {row['pickups']:>14} {row['density']:>14} {row['z_score']:>8}  {row['zone_name']}")


def full_run(spark: SparkSession, trips_path: str | list[str], zones_path: str, out_dir: str,
             draw_maps: bool = False, months: list[str] | None = None,
             print_report: bool = False, cell_size: float = 0.01) -> DataFrame:
    """Hot cells and hot zones over all given trip files; write every output.

    ``months`` limits the run to some delivering months (the dev preset reads
    one). Returns one row: result sizes and the hot cells' spread.
    """
    points = read_points(spark, trips_path)
    if months:
        points = points.filter(F.col("file_month").isin(list(months)))
    zones = read_zones(spark, zones_path)

    write_hot_cells(hot_cells(points, cell_size=cell_size), out_dir)
    saved_cells = read_hot_cells(spark, out_dir)
    write_geojson(saved_cells, out_dir, cell_size)

    write_hot_zones(hot_zones(points, zones), out_dir)
    saved_zones = read_hot_zones(spark, out_dir)
    if print_report:
        print_zone_report(saved_zones.withColumnRenamed("line_no", "rank"))

    if draw_maps:
        write_ranked_csv(cell_layer(saved_cells, cell_size), _path(out_dir, CELL_LAYER_FILE),
                         ["line_no"], list(CELL_LAYER_COLUMNS))
        # The saved zones already carry every scored group: no second pass over the points.
        layer = zone_layer(saved_zones.drop("line_no"), zones)
        layer.write.mode("overwrite").options(**CSV_OPTIONS).csv(_path(out_dir, ZONE_LAYER_FILE))

    summary = summarize_cells(saved_cells)
    n_zones = saved_zones.agg(F.count(F.lit(1)).alias("n")).select(F.col("n")).scalar()
    return summary.select(F.col("cells").alias("hot_cells"), n_zones.alias("zones"), "total_count",
                          "min_g", "max_g", "mean_g", "min_count", "max_count", "mean_count")
