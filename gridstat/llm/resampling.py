"""Choosing documents that resemble a target set, by importance resampling.

Two generative models of hashed word n-grams are learned, one of the target
texts and one of all texts. A document's weight is the ratio of its
probabilities under the two, and documents are drawn without replacement in
proportion to their weights: the highest sums of log weight and Gumbel noise
win (Gumbel top-k).

An n-gram counts once per document, so a name that one text repeats says no
more than one that it mentions. The log ratio of a long text, with all that
speaks for and against it, is scaled down to a text of usual length: neighbouring
words depend on each other, so more of them make no surer, in either direction.
A short text keeps its plain ratio, as it says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstat.llm.words import BLANK_SEPARATED, Words, run_hashes, run_starts, words
from gridstat.plans.workspace import ensure_checkpoint_dir

LOG_BUCKETS = 20
LONGEST = 2
DOUBT = 1.5
USUAL_GRAMS = 500
KEY_STEPS = 64


def _grams(w: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the runs of 1 to ``longest`` words, each bucket once per text."""
    hashes, text = w.hashes(), w.text
    texts, buckets = [], []
    for n in range(1, longest + 1):
        at = run_starts(w.of, n)
        texts.append(text[at])
        buckets.append(run_hashes(hashes, n)[at] >> np.uint64(64 - LOG_BUCKETS))
    pairs = np.unique(np.concatenate(texts) << LOG_BUCKETS | np.concatenate(buckets).astype(np.int64))
    return pairs >> LOG_BUCKETS, pairs & ((1 << LOG_BUCKETS) - 1)


def _log_weights(w: Words, ratios: np.ndarray) -> np.ndarray:
    """Sum of each text's log ratios; one with more than ``USUAL_GRAMS`` n-grams weighs as if it had that many."""
    texts, buckets = _grams(w, LONGEST)
    n = w.last - w.first
    return USUAL_GRAMS * np.bincount(texts, ratios[buckets], n) / np.maximum(USUAL_GRAMS, np.bincount(texts, minlength=n))


def log_ratios(documents: DataFrame, key: str, text: str, target: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Per bucket, log of the share of target texts that hold it over the share of all texts.

    ``target`` has the sorted ids of the target texts. A ratio is drawn towards 0
    by ``DOUBT`` standard errors, so that rare n-grams add no noise. The driver
    gets one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts themselves.
        sums = np.zeros((2, (1 << LOG_BUCKETS) + 1), np.int64)
        for batch in batches:
            wanted = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), target)
            for w in words(batch.column(1), BLANK_SEPARATED):
                texts, buckets = _grams(w, longest)
                here = wanted[w.first:w.last]
                sums[0, :-1] += np.bincount(buckets, minlength=1 << LOG_BUCKETS)
                sums[1, :-1] += np.bincount(buckets[here[texts]], minlength=1 << LOG_BUCKETS)
                sums[:, -1] += (w.counts > 0).sum(), (here & (w.counts > 0)).sum()
        used = np.flatnonzero(sums[0])
        yield pa.record_batch([pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])],
                              ["bucket", "every", "wanted"])

    counted = (documents.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string"))
               .mapInArrow(count, "bucket long, every long, wanted long")
               .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("wanted").alias("wanted")).toArrow())
    sums = np.full((2, (1 << LOG_BUCKETS) + 1), 0.5)
    for row, name in enumerate(("every", "wanted")):
        sums[row, counted["bucket"].to_numpy()] += counted[name].to_numpy()
    sums, texts = sums[:, :-1], sums[:, -1]
    ratio = np.log(sums[1] / texts[1]) - np.log(sums[0] / texts[0])
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - DOUBT * np.sqrt((1 / sums).sum(axis=0)))


def resample(documents: DataFrame, labels: DataFrame, wanted: str, key: str = "doc_id", text: str = "text",
             share: float | None = None, most_labels: int = 50_000, seed: int = 0) -> DataFrame:
    """``key`` and ``log_weight`` of the documents drawn.

    ``labels`` has ``key``; the SQL condition ``wanted`` tells the target texts
    among them. At most ``most_labels`` labelled rows, chosen by a hash of their
    id, are used; the model of all texts covers every document. ``share`` of all
    documents are drawn, by default the share that target texts have among the
    labelled ones. A NULL or empty text weighs 1 (log weight 0), as nothing
    speaks for or against it; rows equal in id share their noise. Without
    labels every weight is 1 and, unless ``share`` says otherwise, all are drawn.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = (labels.select(F.col(f"`{key}`").cast("long").alias("key"), F.expr(wanted).alias("wanted"))
             .where("key is not null and wanted is not null").orderBy(F.xxhash64("key"), "key").limit(most_labels).toArrow())
    is_target = known["wanted"].to_numpy()
    target = np.sort(known["key"].to_numpy()[is_target])
    if share is None:
        share = len(target) / len(is_target) if len(is_target) else 1.0
    ratios = log_ratios(documents, key, text, target) if len(target) else np.zeros(1 << LOG_BUCKETS)
    key_type = documents.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1), BLANK_SEPARATED):
                yield pa.record_batch([batch.column(0).slice(w.first, w.last - w.first), pa.array(_log_weights(w, ratios))],
                                      ["key", "log_weight"])

    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / float(1 << 53)
    drawn = (documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
             .mapInArrow(weigh, f"key {key_type}, log_weight double")
             .withColumn("order", F.col("log_weight") - F.log(-F.log(even))).checkpoint())

    # The k-th highest key lies in one narrow step of a histogram; only that step's rows are ranked.
    step = F.floor(F.greatest(F.lit(-1e6), F.least(F.lit(1e6), "order")) * KEY_STEPS)
    above = drawn.groupBy(step.alias("step")).count().toArrow()
    steps, counts = above["step"].to_numpy(), above["count"].to_numpy()
    order = np.argsort(-steps)
    total = counts.sum()
    k = round(share * float(total))
    before = np.cumsum(counts[order]) - counts[order]
    last = int(np.searchsorted(before, k, "left")) - 1
    if last < 0:
        return drawn.limit(0).select(F.col("key").alias(key), "log_weight")
    edge, room = int(steps[order][last]), int(k - before[last])
    whole = drawn.where(step > edge)
    rank = F.row_number().over(Window.orderBy(F.desc("order"), F.xxhash64("key")))
    part = drawn.where(step == edge).withColumn("rank", rank).where(F.col("rank") <= room).drop("rank")
    return whole.unionByName(part).select(F.col("key").alias(key), "log_weight")
