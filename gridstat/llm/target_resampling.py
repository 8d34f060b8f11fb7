"""Drawing documents that resemble a target set, with exact whole-number weights.

Each run of words falls into one of a fixed number of buckets, and a bucket
gains what its share among the target texts exceeds its share among all texts, on
a log scale. A document's weight is the sum of gains over its runs. It is worked
out on bit planes: one for every binary digit of the document's bucket counts
and one for every digit of the gains, above and below zero. The bits that two
planes have in common count for a power of two, so the sum is exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.words import ALPHANUMERIC, Words, run_starts, words
from gridstat.operators.ranking import number_rows
from gridstat.plans.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
LONG_WORD = 48
BLOCK_TEXTS = 512


def _crc_table() -> np.ndarray:
    """Checksum of each single byte, by the polynomial that zip files use."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def extend_crc32(checksums: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of what each checksum covers followed by the bytes from ``start`` to ``end``."""
    out, length = checksums.copy(), end - start
    order = np.argsort(-length, kind="stable")
    n_long = int((length > LONG_WORD).sum())
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[start[i]:end[i]], int(checksums[i]))
    order = order[n_long:]
    # Words in order of length: those that have a k-th byte are always the first ones.
    state, first = ~checksums[order], start[order]
    reach = np.searchsorted(-length[order], -np.arange(1, LONG_WORD + 1), "right")
    for k, n in enumerate(reach[reach > 0]):
        state[:n] = CRC_TABLE[(state[:n] ^ data[first[:n] + k]) & 255] ^ state[:n] >> 8
    out[order] = ~state
    return out


def run_buckets(w: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to ``longest`` words, joined by one space, repeats included."""
    data = np.append(w.data, np.uint8(0x20))
    blank = len(w.data)
    texts, found, text = [], [], w.text
    at, checksums = np.arange(len(w.start)), np.zeros(len(w.start), np.uint32)
    for n in range(1, longest + 1):
        here = run_starts(w.of, n)
        checksums = checksums[np.searchsorted(at, here)]
        if n > 1:
            checksums = extend_crc32(checksums, data, np.full(len(here), blank), np.full(len(here), blank + 1))
        checksums = extend_crc32(checksums, data, w.start[here + n - 1], w.end[here + n - 1])
        at = here
        texts.append(text[here])
        found.append((checksums % np.uint32(buckets)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(found)


def bucket_counts(table: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """Runs in each bucket over all texts; the driver gets one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for w in words(batch.column(0), ALPHANUMERIC):
                total += np.bincount(run_buckets(w, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    found = (table.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, runs long")
             .groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["runs"].to_numpy()
    return counts


def gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to overall share, rounded down; each bucket counts one run more than it has."""
    buckets, n_every, n_target = len(every), int(every.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n_every + buckets) / ((s + 1) * (n_target + buckets))))
                     for s, t in zip(every.tolist(), target.tolist())], np.int64)


def _planes(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, width: int) -> Iterator[np.ndarray]:
    """The binary digits of a sparse table of counts, lowest first, each as rows of 64-bit words.

    Places must be in order and occur once.
    """
    place = rows * width + (columns >> 6)
    bit = np.uint64(1) << (columns & 63).astype(np.uint64)
    for digit in range(int(values.max(initial=0)).bit_length()):
        has = values >> digit & 1 == 1
        plane = np.zeros(n_rows * width, np.uint64)
        if has.any():
            used = place[has]
            first = np.flatnonzero(np.append(True, used[1:] != used[:-1]))
            plane[used[first]] = np.bitwise_or.reduceat(bit[has], first)
        yield plane.reshape(n_rows, width)


class GainPlanes:
    """The gains of all buckets, cut into binary digits."""

    def __init__(self, gain: np.ndarray) -> None:
        self.buckets, self.width = len(gain), -(-len(gain) // 64)
        at = np.arange(len(gain))
        self.digits = [(sign << k, plane[0]) for sign in (1, -1)
                       for k, plane in enumerate(_planes(at * 0, at, np.maximum(0, sign * gain), 1, self.width))]

    def weights(self, text: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        """Sum of the gains of each of ``n`` texts' runs."""
        cells, counts = np.unique(text * self.buckets + bucket, return_counts=True)
        rows, columns = cells // self.buckets, cells % self.buckets
        out = np.zeros(n, np.int64)
        for first in range(0, n, BLOCK_TEXTS):
            last = min(n, first + BLOCK_TEXTS)
            part = slice(*np.searchsorted(rows, [first, last]))
            for digit, plane in enumerate(_planes(rows[part] - first, columns[part], counts[part], last - first, self.width)):
                # High digits belong to the few texts that repeat a word very often.
                used = np.flatnonzero(plane.any(axis=1))
                plane = plane[used]
                for value, gain in self.digits:
                    out[first + used] += (value << digit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
        return out


def importance_weights(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                       key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every document.

    Features are the runs of 1 to ``longest`` words; words are runs of digits,
    ASCII letters (in lower case) and non-ASCII characters. A NULL or empty text
    has no features and weight 0. Without target texts all buckets gain alike.
    """
    planes = GainPlanes(gains(bucket_counts(documents, text, longest, buckets),
                              bucket_counts(target, target_text, longest, buckets)))
    key_type = documents.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1), ALPHANUMERIC):
                n = w.last - w.first
                texts, found = run_buckets(w, longest, buckets)
                yield pa.record_batch([batch.column(0).slice(w.first, n), pa.array(w.counts.astype(np.int64)),
                                       pa.array(np.bincount(texts, minlength=n)), pa.array(planes.weights(texts, found, n))],
                                      ["key", "n_words", "n_features", "weight"])

    return (documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
            .mapInArrow(weigh, f"key {key_type}, n_words long, n_features long, weight long").withColumnRenamed("key", key))


def draw(weighted: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, key: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank``: the draw without replacement, in proportion to the exponential of the weights.

    The score is the weight with noise that a hash of the key decides (Gumbel
    noise, in thousandths). Of the documents with ``least_words`` words or more,
    ``percent`` in a hundred with the highest scores are ranked from 1, equal
    scores by key; all others have no rank. A row without a key has no score and comes last.
    """
    ensure_checkpoint_dir(weighted.sparkSession)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"`{key}`").cast("string")), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))).checkpoint()
    enough = F.col("n_words") >= least_words
    numbered = number_rows(scored.where(enough), [F.desc_nulls_last("score"), F.asc_nulls_last(f"`{key}`"), F.asc("weight")], "rank")
    drawn = scored.where(enough).count() * percent // 100
    return (numbered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))
