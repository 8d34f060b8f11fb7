"""The operators applied to a data folder's tables, each with its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstat.llm import (decontamination, language_model, lexical_search, licenses, line_dedup, pages, pieces, quality,
                          resampling, secrets, sharding, similarity_join, target_resampling)
from gridstat.sources.dataset import DataFolder

SHARDS = 40
PIECES_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(DataFolder(folder).table(name))


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, with the counts that the rules vote on."""
    s = F.col("statistics")
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("failed").alias("base_failed"), "kept", "quality")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and long hexadecimal strings, also encoded ones."""
    def written(spans: str) -> Column:
        return F.transform(F.col(f"found.{spans}"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *[count(k) for k in secrets.KINDS], _digest(written("plain")).alias("base_sha256"),
                        F.array_join(written("spans"), ",").alias("spans"))


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 uniformly shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages; contaminated from a twentieth of its words."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.col("items")).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes, and where it names them."""
    found = licenses.license_notices(_table(spark, folder, "documents"))
    named = F.transform("phrases", lambda p: p["label"])
    quoted = F.transform("notices", lambda n: n["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.get("phrases", F.lit(0))["start"].alias("first_word"),
                        F.get("phrases", F.size("phrases") - 1)["start"].alias("last_word"),
                        joined(named).alias("base_labels"), joined(F.concat(named, quoted)).alias("labels"), "score")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to the same text.

    The model file is by default the one in the folder that TOKENIZER_DIR names.
    """
    documents = _table(spark, folder, "documents")
    found = pieces.encode_texts(documents, model or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "decoded")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble those labelled good and not toxic."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                               "quality = 1 and toxic = 0")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: documents that share nine tenths of their three-word runs, directly or by links."""
    found = similarity_join.similar_documents(_table(spark, folder, "documents"), length=3, share=90, whole=100)
    return found.drop("row", "component")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a model learned from six sevenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of what stays."""
    return line_dedup.drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    weighted = target_resampling.importance_weights(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return target_resampling.draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
