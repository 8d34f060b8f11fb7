"""Readers for trip records and the point columns the jobs use.

Trips arrive as Parquet: one file, a glob of monthly files, or a folder
(possibly partitioned by ``file_month``). Only the columns a job touches are
read: Spark prunes the scan to them and pushes the filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType,
                 T.ShortType, T.ByteType)

# Schema of a trip record as the meters deliver it.
TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("medallion", T.StringType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("store_and_forward", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amt", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amt", T.DoubleType()),
    T.StructField("tolls_amt", T.DoubleType()),
    T.StructField("total_amt", T.DoubleType()),
    T.StructField("file_month", T.StringType()),
])


def require_numeric(df: DataFrame, *columns: str, source: str = "input") -> DataFrame:
    """Fail with the column's name when it is missing or not numeric."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in fields:
            raise ValueError(f"{source}: required column {name!r} is missing")
        if not isinstance(fields[name], NUMERIC_TYPES):
            raise ValueError(f"{source}: column {name!r} must be numeric, "
                             f"found {fields[name].simpleString()}")
    return df


def read_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All trip records under ``path`` (file, glob, folder or list of them)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_points(spark: SparkSession, path: str | list[str], lat: str = "start_lat",
                lon: str = "start_lon") -> DataFrame:
    """Trip records after checking that the position columns exist and are numeric.

    The positions are returned unchanged: NULL, NaN and infinities are kept,
    so that each job decides which rows count.
    """
    df = read_trips(spark, path)
    require_numeric(df, lat, lon, source=str(path))
    return df
