"""Finding benchmark passages inside training documents by winnowing.

Of every ``WINDOW - K + 1`` consecutive runs of ``K`` words, the one with the
smallest hash is kept as a fingerprint, in documents and benchmark items
alike. Any passage of ``WINDOW`` shared words then shares a fingerprint. The
fingerprints are joined, and each hit is extended over the words around it
to tell which whole windows of the item occur there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.filters import build_filter, passes
from gridstat.llm.words import ALPHANUMERIC, run_hashes, run_starts, words
from gridstat.plans.workspace import ensure_checkpoint_dir

WINDOW = 13
K = 7


def _winnow(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Starts whose hash is the smallest (the first of equals) in some ``width`` consecutive starts of a text."""
    # Runs of another text never share a block: a block counts only if its starts are consecutive.
    n = len(starts) - width + 1
    if n <= 0:
        return starts[:0]
    views = np.lib.stride_tricks.sliding_window_view(hashes[starts], width)
    whole = starts[width - 1:] - starts[:n] == width - 1
    return np.unique((starts[:n] + views.argmin(axis=1))[whole])


def _around(hashes: np.ndarray, of: np.ndarray, text: np.ndarray, at: np.ndarray, window: int, k: int) -> np.ndarray:
    """The words from ``window - k`` before to ``window - 1`` after each start; 0 outside its text."""
    positions = at[:, None] + np.arange(-(window - k), window)
    inside = (positions >= of[text][:, None]) & (positions < of[text + 1][:, None])
    return np.where(inside, hashes[np.where(inside, positions, 0)], np.uint64(0))


def _rows(keys: pa.Array, text: np.ndarray, at: np.ndarray, length: int, prints: np.ndarray,
          around: np.ndarray) -> dict[str, pa.Array]:
    width = around.shape[1]
    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * width)
    return {"key": keys.take(pa.array(text)), "at": pa.array(at.astype(np.int32)),
            "length": pa.array(np.full(len(at), length, np.int32)), "print": pa.array(prints.view(np.int64)),
            "around": pa.ListArray.from_arrays(offsets, pa.array(around.ravel().view(np.int64)))}


def fingerprints(table: DataFrame, key: str, text: str, window: int = WINDOW, k: int = K,
                 short: list[int] | None = None, bits: np.ndarray | None = None) -> DataFrame:
    """Fingerprints with the words around them, and one row per text with its word count.

    Texts of fewer than ``window`` words are matched whole. For the benchmark
    (``short`` None) such a text gives one fingerprint of its own length; for
    documents every run of the lengths in ``short`` does. ``bits`` drops
    fingerprints that the other side has not.
    """
    key_type = table.schema[key].dataType.simpleString()
    names = ["key", "n_words", "at", "length", "print", "around"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for w in words(batch.column(1), ALPHANUMERIC):
                hashes, of = w.hashes(), w.of
                own = keys.slice(w.first, w.last - w.first)
                text_of = w.text
                found = []
                starts = run_starts(of, k)
                runs = run_hashes(hashes, k)
                found.append((k, _winnow(runs, starts, window - k + 1), runs, window))
                lengths = np.unique(w.counts[(w.counts > 0) & (w.counts < window)]) if short is None else short
                for n in map(int, lengths):
                    at = run_starts(of, n)
                    if short is None:
                        at = at[w.counts[text_of[at]] == n]
                    found.append((-n, at, run_hashes(hashes, n), n))
                none = pa.nulls(len(own))
                yield pa.record_batch([own, pa.array(w.counts.astype(np.int64)), none.cast(pa.int32()),
                                       none.cast(pa.int32()), none.cast(pa.int64()),
                                       none.cast(pa.list_(pa.int64()))], names)
                for length, at, runs, whole in found:
                    if bits is not None:
                        at = at[passes(bits, runs[at])]
                    if len(at):
                        of_text = text_of[at]
                        around = _around(hashes, of, of_text, at, whole, abs(length))
                        rows = _rows(own, of_text, at - of[of_text], length, runs[at], around)
                        yield pa.record_batch([rows["key"], pa.nulls(len(at), pa.int64()),
                                               *[rows[c] for c in names[2:]]], names)

    schema = f"key {key_type}, n_words long, at int, length int, print long, around array<long>"
    return table.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(scan, schema)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, k: int = K,
                  key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Per document row: ``n_words``, ``n_hit``, ``items`` (sorted ids of the items found, as strings).

    A window is ``window`` consecutive words of an item, or a whole shorter
    item; a document word is hit if it lies in an occurrence of a window. Words
    are runs of digits, ASCII letters in either case and non-ASCII characters.
    A NULL or empty text has no words and hits nothing; an item without words is
    never found. Items with equal texts are all listed; rows repeating an item
    id count once, and a NULL item id is not listed. Document rows that share an
    id count as one document: each of them gets the hits of all.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = fingerprints(benchmark, item, item_text, window, k).where("print is not null")
    items = items.select(F.col("key").cast("string").alias("item"), "length", "print",
                         F.col("around").alias("item_around")).checkpoint()
    short = sorted(-n for (n,) in items.where("length < 0").select("length").distinct().collect())
    bits = build_filter(items, F.col("print"))
    # One pass over the texts: word counts, and the few fingerprints that items may share.
    scanned = fingerprints(documents, key, text, window, k, short, bits).checkpoint()
    counts = scanned.where("n_words is not null").select("key", "n_words")

    # Words that match without a gap before and after the fingerprint.
    before, after = window - k, window - k
    same = F.transform(F.arrays_zip("around", "item_around"),
                       lambda x: (x["around"] == x["item_around"]) & (x["around"] != 0))

    def matched(places: range) -> F.Column:
        run, total = F.lit(True), F.lit(0)
        for p in places:
            run = run & F.col("same")[p]
            total = total + run.cast("int")
        return total

    joined = (scanned.where("print is not null").join(items, ["print", "length"])
              .select("key", "item", "at", "length", same.alias("same")))
    long = (joined.where("length > 0")
            .select("key", "item", (F.col("at") - matched(range(before - 1, -1, -1))).alias("first"),
                    (F.col("at") + k + matched(range(before + k, before + k + after))).alias("last"))
            .where(F.col("last") - F.col("first") >= window))
    whole = joined.where("length < 0").select("key", "item", F.col("at").alias("first"),
                                              (F.col("at") - F.col("length")).alias("last"))
    spans = long.unionByName(whole).distinct().checkpoint()
    hit = (spans.select("key", F.explode(F.sequence("first", F.col("last") - 1)).alias("word")).distinct()
           .groupBy("key").agg(F.count("*").alias("n_hit")))
    found = (spans.select("key", "item").distinct()
             .groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items")))
    hits = hit.join(found, hit["key"].eqNullSafe(found["key"])).select(hit["key"].alias("hit_key"), "n_hit", "items")
    return (counts.join(hits, F.col("key").eqNullSafe(F.col("hit_key")), "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
