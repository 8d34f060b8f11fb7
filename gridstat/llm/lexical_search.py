"""Ranked search for texts by their words, skipping documents that cannot rank.

The documents are written once as lists of the query words they hold. Blocks
of documents are then searched side by side. In a block, every query word has
a posting list with its highest score, and every pair of words that a query
puts together has the highest score that a document reaches with both. Two
words rarely score highest in the same document, so pairs bound a document
more tightly than the words by themselves. Lists whose bounds together stay
below the worst result so far are never scanned; they are only looked up for
documents that other lists put forward.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridstat.llm.words import ALPHANUMERIC, words
from gridstat.plans.workspace import fresh_folder

QUERY_CHARS = 1 << 24
PARTIAL_RANKINGS = 64


@dataclass
class Queries:
    """Query texts as word numbers: those of query i are ``word[of[i]:of[i + 1]]``, occurring ``times`` each."""

    keys: pa.Array
    vocabulary: np.ndarray
    of: np.ndarray
    word: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Queries:
        """From a table of keys and texts; texts that share a key are one query."""
        keys, texts = (c.combine_chunks() for c in table.columns)
        unique = pc.unique(keys)
        of_text = pc.index_in(keys, unique).to_numpy(zero_copy_only=False)
        query, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for w in words(texts, ALPHANUMERIC):
            query.append(of_text[w.first + w.text])
            hashes.append(w.hashes())
        vocabulary, word = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(np.concatenate(query) * max(1, len(vocabulary)) + word, return_counts=True)
        query, word = np.divmod(pairs, max(1, len(vocabulary)))
        return cls(unique, vocabulary, np.searchsorted(query, np.arange(len(unique) + 1)), word, times)

    def weighted(self, weight: np.ndarray) -> Queries:
        """Without the words that weigh nothing, the others of each query from the heaviest to the lightest."""
        query = np.repeat(np.arange(len(self.keys)), np.diff(self.of))
        order = np.lexsort([self.word, -weight[self.word], query])
        order = order[weight[self.word[order]] > 0]
        return Queries(self.keys, self.vocabulary, np.searchsorted(query[order], np.arange(len(self.keys) + 1)),
                       self.word[order], self.times[order])


@dataclass(frozen=True)
class Statistics:
    """Documents with words, the words in them, and the weight of each query word."""

    documents: int
    words: int
    weight: np.ndarray


def _forward_lists(documents: DataFrame, vocabulary: np.ndarray, key: str, text: str) -> DataFrame:
    """Per document with words: their number, and which query words it holds how often."""
    key_type = documents.schema[key].dataType.simpleString()
    size = max(1, len(vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1), ALPHANUMERIC):
                hashes, n = w.hashes(), w.last - w.first
                found = np.searchsorted(vocabulary, hashes).clip(0, size - 1)
                known = vocabulary[found] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                cells, counts = np.unique(w.text[known] * size + found[known], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(n + 1) * size).astype(np.int32))
                yield pa.record_batch([
                    batch.column(0).slice(w.first, n), pa.array(w.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array((cells % size).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["key", "n", "word", "times"])

    return (documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))
            .mapInArrow(scan, f"key {key_type}, n long, word array<int>, times array<int>").where("n > 0"))


def _statistics(lists: DataFrame, n_words: int) -> Statistics:
    """What the scores need to know of all documents; the driver gets one row per query word."""
    totals = lists.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = lists.select(F.explode("word").alias("word")).groupBy("word").count().toArrow()
    holding = np.zeros(n_words, np.int64)
    holding[held["word"].to_numpy()] = held["count"].to_numpy()
    weight = [math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()]
    return Statistics(*totals, np.array(weight, np.int64))


class Block:
    """Posting lists of some documents, with the bounds of words and of pairs of words."""

    def __init__(self, word: np.ndarray, document: np.ndarray, times: np.ndarray, length: np.ndarray,
                 about: Statistics, pairs: np.ndarray) -> None:
        self.size = len(length)
        order = np.argsort(word, kind="stable")
        word, times, self.document = word[order], times[order].astype(np.int64), document[order]
        spread = 75 + 25 * length * about.documents // about.words
        self.score = about.weight[word] * (10**9 * times // (1000 * times + 12 * spread[self.document]))
        self.of = np.searchsorted(word, np.arange(len(about.weight) + 1))
        self.highest = np.zeros(len(about.weight), np.int64)
        np.maximum.at(self.highest, word, self.score)
        self.together = self._highest_pairs(pairs)

    def postings(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.of[word], self.of[word + 1])
        return self.document[part], self.score[part]

    def _highest_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """The highest score of a document from both words of each pair; ``pairs`` are in order."""
        out = self.highest[pairs].max(axis=1, initial=0)
        scores, last = np.zeros(self.size, np.int64), -1
        for i, (a, b) in enumerate(pairs.tolist()):
            if a != last:
                scores[:] = 0
                at, score = self.postings(a)
                scores[at], last = score, a
            at, score = self.postings(b)
            if len(at):
                out[i] = max(out[i], (scores[at] + score).max())
        return out

    def search(self, word: np.ndarray, times: np.ndarray, pair: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores.

        ``pair`` has the number of each two words that follow one another; an odd
        last word stands alone.
        """
        highest = times * self.highest[word]
        both = np.minimum(times[:-1:2], times[1::2])
        bound = np.add.reduceat(highest, np.arange(0, len(word), 2))
        alone = bound[:len(pair)] - both * (self.highest[word[:-1:2]] + self.highest[word[1::2]])
        bound[:len(pair)] = alone + both * self.together[pair]
        order = np.argsort(bound)
        below = np.cumsum(bound[order])
        skipped = int(np.searchsorted(below, least))
        total = np.zeros(self.size, np.int64)
        for p in order[skipped:]:
            for i in range(2 * p, min(2 * p + 2, len(word))):
                at, score = self.postings(word[i])
                total[at] += times[i] * score
        found = np.flatnonzero(total)
        for p, still in zip(order[:skipped][::-1], below[:skipped][::-1]):
            found = found[total[found] + still >= least]
            for i in range(2 * p, min(2 * p + 2, len(word))):
                at, score = self.postings(word[i])
                if len(at) and len(found):
                    place = np.searchsorted(at, found).clip(0, len(at) - 1)
                    total[found] += np.where(at[place] == found, times[i] * score[place], 0)
        found = found[total[found] >= least]
        return found, total[found]


def _paired(queries: Queries) -> tuple[np.ndarray, list[np.ndarray]]:
    """All pairs of words that bound some query, and for each query the numbers of its pairs."""
    first = [np.arange(a, b - 1, 2) for a, b in zip(queries.of[:-1], queries.of[1:])]
    at = np.concatenate([np.zeros(0, np.int64), *first])
    size = max(1, len(queries.vocabulary))
    pairs, number = np.unique(queries.word[at] * size + queries.word[at + 1 if len(at) else at], return_inverse=True)
    return np.stack(np.divmod(pairs, size), axis=1), np.split(number, np.cumsum([len(f) for f in first], dtype=np.int64)[:-1])[:len(first)]


def _best_of_tasks(lists: DataFrame, queries: Queries, about: Statistics, k: int, key_type: str, item_type: str) -> DataFrame:
    pairs, of_query = _paired(queries)
    key_column = to_arrow_type(lists.schema["key"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in of_query]
        for batch in batches:
            # Documents in order of their keys, so that the smallest comes first among equals.
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_start"))
            word, times = batch.column(2), batch.column(3).flatten().to_numpy()
            held = np.diff(word.offsets.to_numpy())
            block = Block(word.flatten().to_numpy(), np.repeat(np.arange(len(held)), held), times,
                          batch.column(1).to_numpy(), about, pairs)
            for i, pair in enumerate(of_query):
                part = slice(queries.of[i], queries.of[i + 1])
                if part.start == part.stop:
                    continue
                least = -best[i][-1][0] if len(best[i]) == k else 1
                found, score = block.search(queries.word[part], queries.times[part], pair, least)
                if len(found):
                    top = np.lexsort([found, -score])[:k]
                    keys = batch.column(0).take(pa.array(found[top])).to_pylist()
                    new = [(-s, x is not None, x) for s, x in zip(score[top].tolist(), keys)]
                    best[i] = sorted(best[i] + new)[:k]
        rows = [(i, x, -s) for i, results in enumerate(best) for s, _, x in results]
        items, keys, scores = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([queries.keys.take(pa.array(items, pa.int64())), pa.array(keys, key_column),
                               pa.array(scores, pa.int64())], ["item", "key", "score"])

    return lists.mapInArrow(search, f"item {item_type}, key {key_type}, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score`` of the ``k`` best documents for each item's words.

    A word counts more the fewer documents hold it, and the more often the
    document does for its length (BM25, in whole numbers). Words are runs of
    digits, ASCII letters (in lower case) and non-ASCII characters. Equal scores
    rank by key, NULL first; documents without a common word are left out, and
    so are NULL and empty texts on both sides. Equal item rows count once; rows
    that share an item id but not the text are one query with all their words.

    Items go to every task in groups of about ``query_chars`` characters; each
    group is a pass over the documents.
    """
    spark = documents.sparkSession
    queries = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text")).where(
        "text is not null").distinct()
    groups = max(1, -(-(queries.agg(F.sum(F.char_length("text"))).first()[0] or 0) // query_chars))
    key_type, item_type = documents.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    found = None
    for group in range(groups):
        read = Queries.read(queries.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toArrow())
        folder = fresh_folder(spark, "search")
        _forward_lists(documents, read.vocabulary, key, text).write.parquet(folder)
        lists = spark.read.parquet(folder)
        about = _statistics(lists, len(read.vocabulary))
        part = _best_of_tasks(lists, read.weighted(about.weight), about, k, key_type, item_type)
        found = part if found is None else found.unionByName(part)

    # Ranked in two steps, as every task hands in k documents for every item.
    order = [F.desc("score"), F.asc("key")]
    some = Window.partitionBy("item", F.pmod(F.xxhash64("key"), F.lit(PARTIAL_RANKINGS))).orderBy(*order)
    every = Window.partitionBy("item").orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score"))
