"""Scoring texts with a Katz backoff bigram model learned from the same table.

A word seen after its context gets its Good-Turing discounted share of the
context's count. What the discounts leave over goes to the words not seen
there, in proportion to their probabilities without context, so that every
context's probabilities sum to 1. Every slice of the texts counts its bigrams
and asks for each one's total once, however often it holds it; the totals are
made in parts, divided by context, and travel back to the slices. The most
frequent words have short numbers, and their counts fit every task. All others
go by their hash, and slices ask for their counts and backoff weights too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.llm.words import BLANK_SEPARATED, mix, words
from gridstat.plans.workspace import ensure_checkpoint_dir

NUMBERED_WORDS = 1 << 20
PART_TOKENS = 1 << 21
DISCOUNTED = 5
END = np.uint64(0x5DEECE66D)

#: Set in the codes of words without a number, which are negative.
BY_HASH = np.uint64(1 << 63)

OWN = ("key array<{key}>, held_out array<boolean>, tokens array<long>, known array<long>, base array<double>, "
       "text binary, times binary, other_text binary, other_word array<long>")
PARTS = "part long, chunk long, at int, first binary, second binary, n binary, " + OWN
SUMS = ("chunk long, at int, first binary, total binary, unseen binary, context binary, below binary, seen binary, "
        "seen_in_all array<long>, pair_context binary, pair_word binary, " + OWN)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Lists of numbers as compressed bytes: all lowest bytes first, so that small and sorted numbers take little room."""
    return pa.array([(b - a).to_bytes(4, "little") + pa.compress(
        np.ascontiguousarray(values[a:b]).view(np.uint8).reshape(b - a, values.itemsize).T.tobytes(), "zstd", asbytes=True)
        for a, b in pairwise(ends.tolist())], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, and how many each has."""
    lists, width = [np.zeros(0, kind)], np.dtype(kind).itemsize
    for packed in column.to_pylist():
        n = int.from_bytes(packed[:4], "little")
        data = pa.decompress(packed[4:], n * width, "zstd", asbytes=True) if n else b""
        lists.append(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, n).T).view(kind).reshape(n))
    return np.concatenate(lists), np.array([len(x) for x in lists[1:]], np.int64)


def _batch(columns: dict[str, pa.Array], schema: pa.Schema, rows: int) -> pa.RecordBatch:
    return pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type)
                            for f in schema], schema=schema)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 1 to k, from how many bigrams were seen once to k + 1 times.

    Where the counts of counts are too few to give a factor between 0 and 1, a
    count r keeps r / (r + 1).
    """
    k = len(seen) - 1
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (k + 1) * seen[k] / seen[0]
        factors = ((r + 1) * seen[1:] / (r * seen[:k]) - beyond) / (1 - beyond)
    return np.where((factors > 0) & (factors < 1), factors, r / (r + 1))


@dataclass
class Numbered:
    """The numbered words: sorted hashes and training counts; and how many tokens and words there are in all."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    once: int

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities without context of words with these counts; an unseen word has the weight of all words seen once."""
        return np.where(counts > 0, counts, self.once) / (self.tokens + self.once)


def number_words(documents: DataFrame, held_out: Column, text: str, most: int) -> tuple[Numbered, DataFrame]:
    """Count the words of the texts not held out, and number the most frequent ones, at most ``most``.

    Also returns the code (``word``) and count (``n``) of every other word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.append(w.hashes(), np.full(w.last - w.first, END)), return_counts=True)
                     for w in words(batch.column(0), BLANK_SEPARATED)]
            if found:
                hashes, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([f[1] for f in found])).astype(np.int64)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(sums)], ["word", "n"])

    counted = (documents.where(~held_out).select(F.col(f"`{text}`").cast("string"))
               .mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    # Rows by count, highest first: one row per different count.
    histogram = counted.groupBy("n").agg(F.count("*").alias("types")).orderBy(F.desc("n")).toArrow()
    n, types = histogram["n"].to_numpy(), histogram["types"].to_numpy()
    fits = int(np.searchsorted(np.cumsum(types), most - 1, "right"))
    least = int(n[fits - 1]) if fits else int(n[0]) + 1 if len(n) else 1
    end = int(END)
    frequent = counted.where((F.col("n") >= least) | (F.col("word") == end)).toArrow()
    hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    if not len(hashes):
        hashes, counts = np.array([END]), np.array([0])
    order = np.argsort(hashes)
    others = (counted.where((F.col("n") < least) & (F.col("word") != end))
              .select(F.col("word").bitwiseOR(F.lit(int(BY_HASH.astype(np.int64)))).alias("word"), "n"))
    return (Numbered(hashes[order], counts[order], int((n * types).sum()), int(types.sum()), max(1, int(types[n == 1].sum()))),
            others)


def _spread(numbered: Numbered, parts: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
    """Send every slice's bigrams with their counts to the parts, and list the texts themselves."""
    ends = int(np.searchsorted(numbered.hashes, END))
    # The last place is for contexts without a number.
    pieces = np.append(np.maximum(1, -(-numbered.counts * parts // max(1, numbered.tokens))), 1).astype(np.uint64)
    logs = np.log10(numbered.counts + 1.0)
    for batch in batches:
        held_out = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for w in words(batch.column(1), BLANK_SEPARATED):
            n = w.last - w.first
            held = held_out[w.first:w.last]
            hashes = np.insert(w.hashes(), w.of[1:], END)
            sizes = w.counts + 1
            text = np.repeat(np.arange(n), sizes)
            ids = np.searchsorted(numbered.hashes, hashes).clip(0, len(numbered.hashes) - 1)
            known = numbered.hashes[ids] == hashes
            codes = np.where(known, ids, (hashes | BY_HASH).view(np.int64))
            before = np.concatenate([[ends], codes[:-1]])
            before[np.cumsum(sizes)[:-1]] = ends
            # Named by what is in it, a chunk has the same name when its task runs again.
            keys = batch.column(0).slice(w.first, n)
            name = np.append(hashes, np.uint64(crc32(repr((keys.to_pylist(), held.tolist(), sizes.tolist())).encode())))
            chunk = int(np.bitwise_xor.reduce(mix(name + mix(np.arange(len(name), dtype=np.uint64)))).astype(np.int64))

            part = ((mix(before.view(np.uint64)) % np.uint64(parts) + mix(codes.view(np.uint64)) % pieces[np.maximum(before, -1)])
                    % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((codes, before, part))
            sorted_by = [x[order] for x in (part, before, codes)]
            opens = np.flatnonzero(np.any([np.diff(x, prepend=x[0] - 1 if i == 0 else x[0]) != 0 for i, x in enumerate(sorted_by)], axis=0))
            at, first, second = (x[opens] for x in sorted_by)
            trained = np.add.reduceat(~held[text[order]], opens, dtype=np.int32)
            cuts = np.append(np.flatnonzero(np.diff(at, prepend=-1)), len(at))
            yield _batch({"part": pa.array(at[cuts[:-1]]), "chunk": pa.array(np.full(len(cuts) - 1, chunk)),
                          "at": pa.array(cuts[:-1]), "first": _packed(first, cuts), "second": _packed(second, cuts),
                          "n": _packed(trained, cuts)}, schema, len(cuts) - 1)
            own = {"held_out": held, "tokens": sizes.astype(np.int64),
                   "known": np.bincount(text[known], numbered.counts[ids[known]] > 0, n).astype(np.int64),
                   "base": np.bincount(text[known], logs[ids[known]], n), "other_word": codes[~known]}
            packed = {"text": text[order].astype(np.int16), "times": np.diff(np.append(opens, len(order))).astype(np.int32),
                      "other_text": text[~known].astype(np.int16)}
            yield _batch({"part": pa.array([-1 - chunk % parts]), "chunk": pa.array([chunk]),
                          "key": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), keys),
                          **{c: _lists(x, np.array([0, len(x)])) for c, x in own.items()},
                          **{c: _packed(x, np.array([0, len(x)])) for c, x in packed.items()}}, schema, 1)


def _total(numbered: Numbered, schema: pa.Schema, table: pa.Table) -> pa.Table:
    """Answer with each bigram's count in all slices, and sum up what the contexts' backoff weights need."""
    if not table.num_rows:
        return schema.empty_table()
    if table["part"][0].as_py() < 0:
        own = {f.name for f in schema} & set(table.column_names) - {"at", "first"}
        return pa.table([table[f.name].cast(f.type) if f.name in own else pa.nulls(table.num_rows, f.type) for f in schema], schema=schema)
    (first, sizes), (second, _), (n, _) = (_unpacked(table[c], t) for c, t in (("first", np.int64), ("second", np.int64), ("n", np.int32)))
    order = np.lexsort((second, first))
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]))
    sums = np.add.reduceat(n[order].astype(np.int64), opens)
    totals = np.empty(len(n), np.int64)
    totals[order] = np.repeat(sums, np.diff(np.append(opens, len(n))))
    leaders = order[opens[sums > 0]]
    ends = np.append(0, np.cumsum(sizes))
    unseen = totals == 0
    answers = {"chunk": table["chunk"].combine_chunks(), "at": table["at"].combine_chunks(), "first": _packed(first, ends),
               "total": _packed(totals, ends), "unseen": _packed(second[unseen], np.append(0, np.cumsum(unseen))[ends])}
    # What the contexts' seen words would have alone, and how many were seen once, twice and so on.
    context, at = np.unique(first[leaders], return_inverse=True)
    follow, times = second[leaders], sums[sums > 0]
    has_number = follow >= 0
    below = np.bincount(at[has_number], numbered.alone(numbered.counts[follow[has_number]]), len(context))
    low = times <= DISCOUNTED + 1
    by_count = np.bincount(at[low] * (DISCOUNTED + 1) + times[low] - 1, minlength=len(context) * (DISCOUNTED + 1))
    model = {"context": context, "below": below, "seen": by_count.astype(np.int32),
             "pair_context": first[leaders][~has_number], "pair_word": follow[~has_number]}
    in_all = by_count.reshape(-1, DISCOUNTED + 1).sum(axis=0).astype(np.int64)
    return pa.Table.from_batches([_batch(answers, schema, len(sizes)), _batch(
        {"seen_in_all": _lists(in_all, np.array([0, len(in_all)])), **{c: _packed(x, np.array([0, len(x)])) for c, x in model.items()}},
        schema, 1)])


def _backoff(sums: DataFrame, numbered: Numbered, others: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Discounts of counts 1 to k, the numbered contexts' log backoff weights, and ``others`` with theirs (``weight``)."""
    model = sums.where("context is not null")
    seen = model.select("seen_in_all").toArrow()["seen_in_all"].to_pylist()
    factors = discounts(np.sum([np.zeros(DISCOUNTED + 1), *seen], axis=0))
    spared = np.append((1 - factors) * np.arange(1, DISCOUNTED + 1), 0)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (context, _), (below, _), (seen, _) = (_unpacked(x, t) for x, t in zip(batch.columns, (np.int64, np.float64, np.int32)))
            yield pa.record_batch([pa.array(context), pa.array(below), pa.array(seen.reshape(-1, DISCOUNTED + 1) @ spared)],
                                  ["context", "below", "spared"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_unpacked(x, np.int64)[0]) for x in batch.columns], ["context", "follows"])

    each = model.select("context", "below", "seen").mapInArrow(contexts, "context long, below double, spared double")
    if numbered.types > len(numbered.hashes):
        follow = model.select("pair_context", "pair_word").mapInArrow(pairs, "context long, follows long")
        each = each.unionByName(follow.join(others, F.col("follows") == F.col("word")).groupBy("context").agg(
            (F.sum("n") / F.lit(float(numbered.tokens + numbered.once))).alias("below"), F.lit(0.0).alias("spared")))
    each = each.groupBy("context").agg(F.sum("below").alias("below"), F.sum("spared").alias("spared"))
    # One occurrence more than counted is set aside in every context, so that something is always left.
    own = each.where("context >= 0").toArrow()
    left, taken = np.ones(len(numbered.hashes)), np.zeros(len(numbered.hashes))
    context = own["context"].to_numpy()
    left[context] += own["spared"].to_numpy()
    taken[context] = own["below"].to_numpy()
    weight = F.log10((F.col("spared") + 1) / (F.col("n") + 1) / F.greatest(F.lit(1e-12), 1 - F.col("below")))
    weighed = others.join(each.where("context < 0"), F.col("word") == F.col("context"), "left").select(
        "word", "n", F.coalesce(weight, -F.log10(F.col("n") + 1.0)).alias("weight"))
    return factors, np.log10(left / (numbered.counts + 1.0) / np.maximum(1e-12, 1 - taken)), weighed


def score_texts(documents: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                numbered_words: int = NUMBERED_WORDS, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Log10 probabilities of every text, from counts over the texts for which ``held_out`` is false.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens whose word
    occurs in training), ``train_tokens``, ``base_score`` (single words, one added to
    every count) and ``score`` (the backoff model). Tokens are a text's words, A-Z in
    lower case, separated by spaces and tabs to carriage returns, and an end mark. A
    NULL or empty text is just its end mark. ``numbered_words`` and ``part_tokens``
    change the memory that tasks need, not the result. All words not in training count as one
    unknown word. Repeated rows are scored, and counted, each time.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    held_out = F.coalesce(held_out, F.lit(False))
    numbered, others = number_words(documents, held_out, text, numbered_words)
    parts = max(1, -(-numbered.tokens // part_tokens))
    key_type = documents.schema[key].dataType.simpleString()
    shared = spark.sparkContext.broadcast(numbered)

    parts_type, sums_type = PARTS.format(key=key_type), SUMS.format(key=key_type)
    parts_schema, sums_schema = (spark.createDataFrame([], t).toArrow().schema for t in (parts_type, sums_type))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _spread(shared.value, parts, parts_schema, batches)

    def total(table: pa.Table) -> pa.Table:
        return _total(shared.value, sums_schema, table)

    sums = (documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"), held_out.alias("held_out"))
            .mapInArrow(spread, parts_type).groupBy("part").applyInArrow(total, sums_type).checkpoint())
    factors, weights, weighed = _backoff(sums, numbered, others)
    model = spark.sparkContext.broadcast((np.append(factors, 1.0), weights))
    base = np.log10(numbered.tokens + numbered.types + 1.0)

    def add_up(table: pa.Table) -> pa.Table:
        numbered, (factors, weights) = shared.value, model.value
        own = table.filter(table["key"].is_valid())
        # Slices that are equal in ids and texts share a name, and get the same answers.
        copies = own.num_rows
        text, times, other_text = (_unpacked(own[c][:1], t)[0] for c, t in (("text", np.int16), ("times", np.int32), ("other_text", np.int16)))
        own = {c: own[c].combine_chunks()[0].values for c in ("key", "held_out", "tokens", "known", "base", "other_word")}
        n, other_word = len(own["key"]), own["other_word"].to_numpy()
        asked = table.filter(table["word"].is_valid())
        asked = pa.table({c: pa.chunked_array([x.flatten() for x in asked[c].chunks], asked[c].type.value_type)
                          for c in ("word", "n", "weight")}).sort_by("word")
        # A word that no answer tells of does not occur in training.
        words, counts, weight = (np.append(asked[c].to_numpy(), x) for c, x in (("word", 0), ("n", 0), ("weight", 0.0)))

        def look_up(codes: np.ndarray, numbers: np.ndarray, answers: np.ndarray) -> np.ndarray:
            place = np.searchsorted(words[:-1], codes)
            place = np.where(words[place] == codes, place, len(words) - 1)
            return np.where(codes >= 0, numbers[np.maximum(codes, 0)], answers[place])

        answers = table.filter(table["total"].is_valid())
        (first, sizes), (totals, _), (unseen, _) = (_unpacked(answers[c], np.int64) for c in ("first", "total", "unseen"))
        at = np.arange(sizes.sum()) + np.repeat(answers["at"].to_numpy() - np.cumsum(sizes) + sizes, sizes)
        value = np.empty(len(times))
        seen = totals > 0
        value[at[seen]] = np.log10(totals[seen] * factors[np.minimum(totals[seen], DISCOUNTED + 1) - 1]
                                   / (look_up(first[seen], numbered.counts, counts) + 1.0))
        value[at[~seen]] = (look_up(first[~seen], weights, weight)
                            + np.log10(numbered.alone(look_up(unseen, numbered.counts, counts))))
        other = look_up(other_word, numbered.counts, counts)
        tokens = own["tokens"].to_numpy()
        sums = {"n_tokens": tokens, "n_known": own["known"].to_numpy() + np.bincount(other_text[other > 0], minlength=n),
                "base_score": own["base"].to_numpy() + np.bincount(other_text, np.log10(other + 1.0), n) - tokens * base,
                "score": np.bincount(text, np.repeat(value, times), n)}
        return pa.table({c: pa.chunked_array([x] * copies) for c, x in (
            ("key", own["key"]), ("held_out", own["held_out"]), *((c, pa.array(x)) for c, x in sums.items()))})

    slices = sums.where("context is null").drop("context", "below", "seen", "seen_in_all", "pair_context", "pair_word")
    if numbered.types > len(numbered.hashes):
        asked = slices.where("key is not null").select("chunk", F.explode(F.array_distinct("other_word")).alias("word")).distinct()
        told = asked.join(weighed, "word").groupBy("chunk").agg(*[F.collect_list(c).alias(c) for c in ("word", "n", "weight")])
        slices = slices.unionByName(told, allowMissingColumns=True)
    else:
        slices = slices.withColumns({c: F.lit(None).cast(t) for c, t in (
            ("word", "array<long>"), ("n", "array<long>"), ("weight", "array<double>"))})
    return (slices.groupBy("chunk")
            .applyInArrow(add_up, f"key {key_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(numbered.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
