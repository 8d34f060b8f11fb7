"""CSV, GeoJSON and table writers, with readers that prove the round trip.

Ranked results (a top-k) are small by construction: they are written as one
ordered file with a header. Unbounded results (all scored cells, all points)
are written in parallel, one part file per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from gridstat.functions.geojson import COLLECTION_DDL, FEATURE_DDL

# RFC 4180 quoting, with surrounding spaces kept: zone names may carry
# commas, quotes, accents and leading or trailing blanks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# Stands for an empty string while a file is read, which would else become NULL.
EMPTY_STRING = "\u0001empty"


def write_ranked_csv(df: DataFrame, path: str, order_by: Sequence[str],
                     columns: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with one CSV file, header first, rows in ``order_by`` order.

    Meant for bounded results such as a top-k; an empty result still gets its
    header line.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in order_by]
    ordered = df.repartition(1).sortWithinPartitions(*order_by).select(*cols)
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read a CSV result with an explicit schema; fail naming it when missing.

    A quoted empty value is an empty string, nothing at all is NULL.
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("emptyValue", EMPTY_STRING)
              .schema(schema))
    raw = _read_or_explain(lambda: reader.csv(path), path, name)
    return raw.select(*[F.when(F.col(f.name) == EMPTY_STRING, "").otherwise(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])


def with_line_numbers(df: DataFrame, col: str = "line_no") -> DataFrame:
    """Number the rows of a small single-file read in file order, from 1."""
    w = Window.orderBy(F.monotonically_increasing_id())
    return df.select(F.row_number().over(w).cast("int").alias(col), *df.columns)


def write_feature_collection(features: DataFrame, path: str, order_by: str = "rank",
                             feature: str = "feature") -> None:
    """Overwrite ``path`` with one GeoJSON FeatureCollection, features in order.

    The features are gathered into one document, so this is for a bounded
    result such as a top-k. No rows give ``"features": []``.
    """
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("k"), F.col(feature).alias("f")))),
        lambda s: s.getField("f"))
    doc = features.agg(F.struct(F.lit("FeatureCollection").alias("type"),
                                F.coalesce(ordered, F.array()).alias("features")).alias("doc"))
    doc.select(F.to_json("doc").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """The features of a written collection, one row each, with 1-based ``position``."""
    raw = _read_or_explain(lambda: spark.read.text(path), path, None)
    doc = raw.select(F.from_json("value", COLLECTION_DDL).alias("doc"))
    return doc.select(F.col("doc.type").alias("type"),
                      F.posexplode("doc.features").alias("pos", "feature")).select(
        "type", (F.col("pos") + 1).cast("int").alias("position"), "feature")


def write_features_ndjson(features: DataFrame, path: str, feature: str = "feature") -> None:
    """Overwrite ``path`` with newline-delimited GeoJSON features, written in parallel."""
    features.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(path)


def read_features_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """The features of a newline-delimited GeoJSON folder, one row each (``feature``)."""
    raw = _read_or_explain(lambda: spark.read.text(path), path, None)
    return raw.select(F.from_json("value", FEATURE_DDL).alias("feature"))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing only the partitions present.

    Dynamic partition overwrite makes a rerun of the same input idempotent: a
    load that stopped half way is simply loaded again.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _read_or_explain(read, path: str, name: str | None) -> DataFrame:
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"result {name or path!r} is missing at {path}") from exc
        raise
