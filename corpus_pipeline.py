"""Turning raw documents into training tokens, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that the one
before kept, and each result is written as Parquet and read again, so a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstat.llm import decontamination, pieces, quality, secrets, similarity_join
from gridstat.llm.filters import build_filter, may_be_among
from gridstat.llm.queries import PIECES_FILE
from gridstat.plans.workspace import fresh_folder
from gridstat.sources.dataset import DataFolder


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near copies one document, that with the smallest id.

    Copies share at least 0.8 of their five-word runs, directly or by links. A
    NULL id comes last; among equal ids a hash of the text decides.
    """
    rows = (similarity_join.similar_documents(docs).where("component is not null").groupBy("row")
            .agg(F.first("component").alias("component"), F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .checkpoint())
    first = rows.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    others = rows.join(first, "row", "left_anti").select("row")
    repeated = rows.where("copies > 1").join(first, "row", "left_semi").select("row")
    hashed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    # Most documents have no copies and stay where they are; only the rest is sent to be looked up.
    copied = others.unionByName(repeated)
    looked_up = may_be_among(build_filter(copied, F.col("row")), F.col("row"))
    once = hashed.where(~looked_up).unionByName(hashed.where(looked_up).join(copied, "row", "left_anti"))
    first_rows = hashed.where(looked_up).join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return once.unionByName(first_rows).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more of the words stem from benchmark passages."""
    found = decontamination.contamination(docs, spark.read.parquet(DataFolder(sf_dir).table("benchmark")))
    hit = found.where("n_hit > 0 and 20 * n_hit >= n_words").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts, encoded ones too."""
    return docs.withColumn("text", secrets.mask_secrets(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as vocabulary pieces; the model file lies in the folder that TOKENIZER_DIR names."""
    found = pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_bad),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training tokens of a data folder's documents."""
    docs = spark.read.parquet(DataFolder(sf_dir).table("documents"))
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
