"""Readers for the zone rectangles and the analyst's zone weights.

Zones are read with an explicit schema, never inferred: a CSV whose values
sit in another order than its header would otherwise be read silently wrong.
``column_order`` names the real order of a header-less or mislabelled CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("area", T.IntegerType()),
])

ZONE_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("neighbor_zone_id", T.LongType()),
    T.StructField("weight", T.DoubleType()),
])


def _conform(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{source}: required column(s) missing: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet",
               column_order: list[str] | None = None) -> DataFrame:
    """Zone rectangles with the schema ``ZONES_SCHEMA``.

    Parquet columns are matched by name and cast to the schema's types. A CSV
    is read with a header and RFC 4180 quoting (a quote inside a quoted field
    is doubled); its header must name the schema's columns, in any order, and
    ``column_order`` gives the real order of a file whose header is wrong.
    """
    if fmt == "parquet":
        return _conform(spark.read.parquet(path), ZONES_SCHEMA, path)
    if fmt == "csv":
        if column_order:
            fields = {f.name: f for f in ZONES_SCHEMA.fields}
            schema = T.StructType([fields[c] for c in column_order])
        else:
            schema = ZONES_SCHEMA
        raw = (spark.read.option("header", True).option("mode", "FAILFAST")
               .option("quote", '"').option("escape", '"')
               .option("enforceSchema", column_order is not None).schema(schema).csv(path))
        return _conform(raw, ZONES_SCHEMA, path)
    raise ValueError(f"unsupported zone format {fmt!r}")


def read_zone_weights(spark: SparkSession, path: str) -> DataFrame:
    """Analyst-supplied spatial weights between zones."""
    return _conform(spark.read.parquet(path), ZONE_WEIGHTS_SCHEMA, path)
