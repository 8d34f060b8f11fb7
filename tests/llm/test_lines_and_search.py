"""Shared lines, target resampling and ranked search against plain brute-force versions. All texts are made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridstat.llm import lexical_search, line_dedup, target_resampling
from gridstat.llm.words import ALPHANUMERIC, words

BLANKS = " \t\n\x0b\x0c\r"
#: Columns named as those that the operators use themselves.
SCHEMA = "doc_id long, text string, key string, line int, keep string, weight int, rank string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2, "z") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(1)
    shared = [f"Notice {i}: " + "ÄÖ shared by many "[:18 - i] * 3 for i in range(12)]
    texts = []
    for i in range(60):
        lines = [f"A line of document {i} alone, number {k}, long enough" for k in range(rng.randrange(4))]
        lines += [rng.choice(["", "  ", "\t"]) + rng.choice([str, str.upper, str.lower])(rng.choice(shared)) + rng.choice(["", " \r"])
                  for _ in range(rng.randrange(5))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return list(enumerate([*texts, None, "", "\n\n", texts[0], "\n" * 200 + shared[0] + "\n" * 70 + shared[1] + "\nend"]))


def _without_shared(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(BLANKS))].add(i)

    def stays(i, line):
        among = holders[_lower(line.strip(BLANKS))]
        return len(_lower(line.strip(BLANKS))) < 40 or len(among) < 5 or max(among) == i

    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if stays(i, x)]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


@pytest.mark.parametrize("least_common", [1, 10, 1000])
def test_line_bitmaps_however_common_lines_are_judged(spark, lined, least_common):
    want = _without_shared(lined)
    found = line_dedup.line_bitmaps(_documents(spark, lined), least_common=least_common).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {i: n for i, (_, n, _) in want.items() if n}
    for r in found:
        lines = dict(lined)[r["doc_id"]].split("\n")
        bits = {word: bits for word, bits in r["keep"]}
        assert "\n".join(x for i, x in enumerate(lines) if bits.get(i >> 6, -1) >> (i & 63) & 1) == want[r["doc_id"]][2]


def test_drop_shared_lines(spark, lined):
    documents = _documents(spark, lined)
    found = line_dedup.drop_shared_lines(documents)
    assert found.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in found.collect()} == _without_shared(lined)
    assert line_dedup.drop_shared_lines(documents.limit(0)).count() == 0


def test_shared_lines_of_repeated_rows_and_missing_ids(spark):
    line = "this line is in all of them and has over forty characters"
    rows = [(None, line), (None, line), (1, line), (1, line), (1, "other\n" + line), (2, line), (3, line), (4, line)]
    assert {r["n_dropped"] for r in line_dedup.drop_shared_lines(_documents(spark, rows)).collect()} == {0}
    found = line_dedup.drop_shared_lines(_documents(spark, [*rows, (5, line)])).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [
        (0, line), (0, line), (1, ""), (1, ""), (1, "other"), (2, ""), (3, ""), (4, ""), (5, line)]


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(2)
    vocabulary = [rng.choice(["w", "Ü", "7", "x" * 60]) + str(i) for i in range(150)]
    rows = [" ".join(rng.choice(vocabulary[:int(150 * rng.random() ** 2) + 1]) for _ in range(rng.choice([1, 5, 30, 300])))
            for _ in range(200)]
    return list(enumerate([*rows, None, "", "-- ..", "w1 " * 3000, rows[0], rows[0]]))


@pytest.fixture(scope="module")
def items(prose):
    return [(i, t) for i, (_, t) in enumerate(prose[3:90:3])] + [(100, None), (101, ""), (102, "nowhere found"), (103, "w1 w1 w2")]


def _features(text, longest):
    w = _words(text)
    return [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 100)])
def test_importance_weights(spark, prose, items, longest, buckets):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    every = Counter(bucket(f) for _, t in prose for f in _features(t, longest))
    target = Counter(bucket(f) for _, t in items for f in _features(t, longest))
    n_every, n_target = sum(every.values()), sum(target.values())
    gain = [math.floor(1000 * math.log((target[b] + 1) * (n_every + buckets) / ((every[b] + 1) * (n_target + buckets))))
            for b in range(buckets)]
    found = target_resampling.importance_weights(
        _documents(spark, prose), spark.createDataFrame(items, "item_id long, text string"), longest, buckets).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_features"], r["weight"]) for r in found} == {
        i: (len(_words(t)), len(_features(t, longest)), sum(gain[bucket(f)] for f in _features(t, longest))) for i, t in prose}


def test_draw(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(40), rng.randrange(-3000, 3000)) for i in range(500)] + [(None, 30, 5), (None, 30, 5)]
    found = target_resampling.draw(spark.createDataFrame(rows, "doc_id long, n_words long, weight long")).collect()

    def score(i, weight):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        return weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))

    best = sorted((-score(i, weight), i) for i, n, weight in rows if n >= 20 and i is not None)
    drawn = [i for _, i in best[:(len(best) + 2) * 10 // 100]]
    assert [r["doc_id"] for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(drawn) + 1))
    assert {r["doc_id"]: r["score"] for r in found} == {i: None if i is None else score(i, w) for i, _, w in rows}


def test_checksums_of_long_and_short_words():
    text = " ".join("ab"[i % 2] * i for i in range(1, 120))
    w = next(words(pa.array([text]), ALPHANUMERIC))
    none = np.zeros(len(w.start), np.uint32)
    assert target_resampling.extend_crc32(none, w.data, w.start, w.end).tolist() == [zlib.crc32(x.encode()) for x in text.split()]


@pytest.mark.parametrize("query_chars", [1 << 24, 4000])
def test_rank_documents(spark, prose, items, query_chars):
    texts = {i: Counter(_words(t)) for i, t in prose if _words(t)}
    n, length = len(texts), sum(sum(c.values()) for c in texts.values())
    holding = Counter(x for c in texts.values() for x in c)
    want = set()
    for item, text in items:
        scores = []
        for i, c in texts.items():
            spread = 75 + 25 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 12 * spread))
                        for x in _words(text) if x in c)
            scores.append((-score, i))
        want |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:20]) if s}
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.rank_documents(_documents(spark, prose), table, query_chars=query_chars).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_search_without_rows(spark, prose, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.rank_documents(_documents(spark, prose).limit(0), table).count() == 0
    assert lexical_search.rank_documents(_documents(spark, prose), table.limit(0)).count() == 0
