"""Dropping lines that many documents share, such as menus, notices and signatures.

Only hashes of lines are moved. They are partitioned by ranges of the hash and
sorted within a hash by document, newest first, and line number; a pass in that
order meets the occurrence that stays before all others. What comes back per
document is a bitmap of its lines, not its text. Everything runs in Spark's own
functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstat.plans.workspace import ensure_checkpoint_dir, fresh_folder

BLANKS = " \t\n\x0b\x0c\r"
COMMON_LINES = 10_000
LEAST_COMMON = 1_000
LINE = ["hash_1", "hash_2"]
DOCUMENT = ["key", "text_hash"]


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else; pure ASCII takes the fast way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _text(documents: DataFrame, text: str) -> Column:
    return F.coalesce(documents[f"`{text}`"].cast("string"), F.lit(""))


def _long_lines(documents: DataFrame, key: str, text: str, least_chars: int) -> DataFrame:
    """One row of hashes per line that is long enough to be judged."""
    body = _text(documents, text)
    lines = documents.select(documents[f"`{key}`"].alias("key"), F.xxhash64(body).alias("text_hash"),
                             F.posexplode(F.split(body, "\n")).alias("line", "value"))
    trimmed = lines.where("key is not null").withColumn("value", F.btrim("value", F.lit(BLANKS)))
    return (trimmed.where(F.char_length("value") >= least_chars).withColumn("value", _lower_ascii(F.col("value")))
            .select(*DOCUMENT, "line", F.xxhash64("value").alias("hash_1"), F.xxhash64(F.lit(1), "value").alias("hash_2")))


def line_bitmaps(documents: DataFrame, least_chars: int = 40, least_documents: int = 5, key: str = "doc_id",
                 text: str = "text", least_common: int = LEAST_COMMON) -> DataFrame:
    """``key``, ``text_hash``, ``n_dropped`` and ``keep`` of every document that loses lines.

    A line counts by its text without blanks at both ends and with A-Z in lower
    case. Lines of at least ``least_chars`` characters that are found in
    ``least_documents`` documents or more stay only in the one with the largest
    key. ``keep`` lists words of 64 lines, one bit a line (1: stays); words that
    are not listed keep all their lines. Rows with equal keys are one document,
    and each has its own bitmap unless their texts are equal too. A row without a
    key keeps all its lines and counts for no other. Texts that are NULL or
    empty have one empty line.

    A line that fills more than one in ``COMMON_LINES`` of all rows is judged by
    aggregates instead, as its rows would not fit one range. There can be only
    ``COMMON_LINES`` such lines, so sending them to every task is safe.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines = _long_lines(documents, key, text, least_chars).checkpoint()
    most = max(lines.count() // COMMON_LINES, least_common)
    common = F.broadcast(lines.groupBy(*LINE).count().where(F.col("count") > most).select(*LINE).checkpoint())

    # The secondary sort: a line's occurrences from the last document to the first.
    ordered = Window.partitionBy(*LINE).orderBy(F.desc("key"), "line")
    opens = (F.row_number().over(ordered) == 1) | (F.lag("key").over(ordered) != F.col("key"))
    streamed = (lines.join(common, LINE, "left_anti").repartitionByRange("hash_1")
                .select("*", F.first("key").over(ordered).alias("last"), opens.alias("opens"))
                .withColumn("documents", F.count_if("opens").over(Window.partitionBy(*LINE)))
                .where((F.col("documents") >= least_documents) & (F.col("key") != F.col("last"))).select(*DOCUMENT, "line"))

    among = lines.join(common, LINE)
    judged = (among.groupBy(*LINE, "key").agg(F.lit(1).alias("one")).groupBy(*LINE)
              .agg(F.count("*").alias("documents"), F.max("key").alias("last")).where(F.col("documents") >= least_documents))
    aggregated = among.join(F.broadcast(judged), LINE).where(F.col("key") != F.col("last")).select(*DOCUMENT, "line")

    bit = F.expr("shiftleft(1L, line & 63)")
    words = (streamed.unionByName(aggregated).repartition(*DOCUMENT)
             .groupBy(*DOCUMENT, F.shiftright("line", 6).alias("word")).agg(F.bit_or(bit).alias("dropped")))
    found = words.groupBy(*DOCUMENT).agg(
        F.sum(F.bit_count("dropped")).cast("long").alias("n_dropped"),
        F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("keep"))
    return found.withColumnRenamed("key", key)


def _every_word(keep: Column) -> Column:
    """The bitmap with all words from the first on, so that a line's word is found by its number."""
    return F.element_at(F.transform(F.array(keep), lambda words: F.flatten(F.transform(words, lambda x, i: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), x["word"] - F.coalesce(F.get(words, i - 1)["word"], F.lit(-1)) - 1),
        F.array(x["bits"]))))), 1)


def drop_shared_lines(documents: DataFrame, least_chars: int = 40, least_documents: int = 5, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``documents`` without the lines that ``line_bitmaps`` drops, with ``n_lines`` (before) and ``n_dropped`` added.

    A text that loses all its lines is empty, and a NULL text becomes empty.
    Columns of the input named as the two new ones are replaced.
    """
    spark, folder = documents.sparkSession, fresh_folder(documents.sparkSession, "line-bitmaps")
    bitmaps = line_bitmaps(documents, least_chars, least_documents, key, text)
    bitmaps.select(F.col(f"`{key}`").alias("key"), "text_hash", "n_dropped", _every_word(F.col("keep")).alias("keep")
                   ).write.parquet(folder)
    # Read back, the bitmaps have a known size: Spark sends small ones to the texts instead of moving the texts.
    saved = spark.read.parquet(folder)

    body = _text(documents, text)
    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept if c != text]).alias("row"),
                            F.col(f"`{key}`").alias("key"), body.alias("text"), F.xxhash64(body).alias("text_hash"))
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda line, i: F.coalesce(
        F.getbit(F.get("keep", F.shiftright(i, 6)), i.bitwiseAND(F.lit(63))) == 1, F.lit(True)))
    shortened = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    return rows.join(saved, DOCUMENT, "left").select(
        *[shortened.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
