"""Texts and pages that are huge, broken or alike in unlucky ways. All of them, secrets included, are made up here."""

from __future__ import annotations

import base64
import bz2
import gzip
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridstat.llm import licenses, pages, quality, resampling, secrets, similarity_join
from gridstat.llm.words import BLANK_SEPARATED, words

KEY = "AKIA" + "Q7" * 8


def test_plain_secrets_against_a_slow_search():
    """Every match of each kind, leftmost first, found by trying all starts and ends."""
    rng = random.Random(7)
    parts = ["password", "Token", "api_key", "apikey", '"', "'", " ", ":", "=", "abc", "0123456789abcdef", "AKIA", "QX7", "é", "\n", "/+."]
    whole = {"assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    for _ in range(300):
        text, want = "".join(rng.choice(parts) for _ in range(rng.randrange(25))), []
        for kind, pattern in whole.items():
            at = 0
            while at < len(text):
                end = next((e for e in range(len(text), at, -1) if re.fullmatch(pattern, text[at:e])), None)
                if end is None:
                    at += 1
                    continue
                value = re.search(r"[A-Za-z0-9+/_.=-]*\Z", re.split("[:=]", text[at:end], maxsplit=1)[-1])[0] if kind == "assign" else ""
                if end - at >= {"assign": 0, "access": 18, "hex": 16}[kind] and (kind != "assign" or len(value) >= 12):
                    want.append((at, end, kind))
                at = end
        assert sorted(secrets.scan(text)) == sorted(want), text


def test_a_small_text_that_unpacks_to_a_large_one(monkeypatch):
    monkeypatch.setattr(secrets, "WINDOW", 1 << 18)
    filler = b"words that fill the space " * 40_000
    for pack in (gzip.compress, zlib.compress, bz2.compress, lambda x: gzip.compress(zlib.compress(x))):
        for data in (filler + KEY.encode() + filler, KEY.encode() + filler, filler + b" token=abcdefghijklmno"):
            text = "see " + base64.b64encode(pack(data)).decode() + " end"
            plain, every = secrets.find_secrets(text)
            assert not plain and len(every) == 1 and every[0][:2] == (4, len(text) - 4)
        assert secrets.find_secrets("see " + base64.b64encode(pack(filler)).decode())[1] == []
        assert secrets.find_secrets("see " + base64.b64encode(pack(KEY.encode() + filler + b"\xff")).decode())[1] == []


def test_spans_after_many_decoded_passages():
    text = "%41 x " * 1000 + base64.b64encode(f"is {KEY} ok".encode()).decode() + " %42 " + KEY
    plain, every = secrets.find_secrets(text)
    assert plain == [(len(text) - len(KEY), len(text), "access")]
    assert every == [(6000, text.index(" %42"), "access"), *plain]


def _quick(work) -> bool:
    start = time.monotonic()
    work()
    return time.monotonic() - start < 5


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '\" ", "<!-- ", "<aaa", "<script>", "<a b='>"])
def test_pages_of_broken_tags_take_no_longer_than_others(part):
    assert _quick(lambda: pages.blocks(part * 200_000)) and _quick(lambda: pages.blocks(part * 200_000 + ">"))


def test_text_after_an_attribute_that_is_never_closed():
    assert pages.blocks("<p>one</p><a href=\"x>two</a><p>three</p>") == (["one", "two", "three"], False)
    assert pages.blocks("<p>one</p>1 <b 2") == (["one", "1 <b 2"], False)


def test_own_lines_leaves_a_longest_common_subsequence():
    def longest(a, b):
        rows = [[0] * (len(b) + 1)]
        for x in a:
            rows.append([0])
            for j, y in enumerate(b):
                rows[-1].append(rows[-2][j] + 1 if x == y else max(rows[-2][j + 1], rows[-1][j]))
        return rows[-1][-1]

    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        own = pages.own_lines(a, b)
        left = iter(a)
        assert len(own) == len(a) - longest(a, b) and all(x in left for x in own)
    assert _quick(lambda: pages.own_lines(["same"] * 5000, ["same"] * 6000))


def test_licenses_with_changed_words_and_their_siblings(spark):
    changed = {"mpl-2": ("was not distributed with", "did not come with"), "isc": ("any purpose", "every purpose"),
               "epl-2": ("accompanying materials", "other files"), "cc0": ("the author", "Jane Doe"),
               "unlicense": ("for any purpose", "for all purposes"), "bsd-2": ("in the documentation", "in a manual"),
               "bsd-3": ("the copyright holder", "Jane Doe")}
    docs = {}
    for label, (old, new) in changed.items():
        text = " ".join(licenses.NOTICES[label].split())
        assert old in text
        docs |= {text: [label], text.replace(old, new): [label]}
    docs |= {" ".join(licenses.NOTICES["epl-2"].split()).replace("2.0", "1.0"): [],
             " ".join(licenses.NOTICES["mpl-2"].split()).replace("2.0", "1.1"): []}
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in licenses.license_notices(table).collect()}
    assert [got[i] for i in range(len(docs))] == list(docs.values())


def test_weights_of_texts_of_any_length():
    """Up to the usual length the plain sum of log ratios counts, from there on its share for that length."""
    ratios = np.random.default_rng(1).normal(size=1 << resampling.LOG_BUCKETS)
    for n in (5, 249, 500, 5000):
        (w,) = words(pa.array([" ".join(f"w{i}" for i in range(n))]), BLANK_SEPARATED)
        _, buckets = resampling._grams(w, resampling.LONGEST)
        want = ratios[buckets].sum() * min(1, resampling.USUAL_GRAMS / len(buckets))
        assert np.isclose(resampling._log_weights(w, ratios)[0], want)


def test_draw_equals_a_full_sort(spark):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 11}") for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 < 3)) for i in range(600)], "doc_id long, good int")
    every = resampling.resample(docs, labels, "good = 1", share=1.0)
    noise = -F.log(-F.log((F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 11) + 0.5) / float(1 << 53)))
    order = [r["doc_id"] for r in every.orderBy((F.col("log_weight") + noise).desc()).collect()]
    assert len(order) == 600
    for share in (0.01, 0.5):
        drawn = {r["doc_id"] for r in resampling.resample(docs, labels, "good = 1", share=share).collect()}
        assert drawn == set(order[:round(share * 600)])


def test_unlike_sets_with_common_parts_are_not_tied():
    """Groups tie all linked sets, and no family of unlike short texts comes about."""
    rng = np.random.default_rng(5)
    threshold = similarity_join.Threshold(8, 10)
    common = rng.integers(1, 1 << 63, 3, dtype=np.uint64)
    sets = [np.unique(np.append(common, rng.integers(1, 1 << 63, 12, dtype=np.uint64))) for _ in range(300)]
    sets += [np.delete(sets[i], 5) for i in range(50)]
    sizes = np.array([len(s) for s in sets])
    bits = similarity_join._bitmaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
    tied = similarity_join._tie_groups(np.zeros(len(sets), np.int64), sizes, bits, threshold)
    assert all(tied[300 + i] == tied[i] for i in range(50))
    assert np.bincount(tied).max() <= 4


def test_estimates_that_do_not_settle(spark):
    patterns = spark.createDataFrame([(1, 1, 50), (1, -1, 20), (-1, -1, 9)], "a int, b int, n long")
    assert 0 < quality.estimate(patterns, ["a", "b"])[0] < 1
    with pytest.raises(RuntimeError, match="2 rounds"):
        quality.estimate(patterns, ["a", "b"], rounds=2, tolerance=0.0)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    prose = [" ".join(rng.choice(["the", "of", "and", "river", "stone", "walks", "green", "over"]) + rng.choice(["", "s", "ly"]) + str(rng.randrange(99))
                      for _ in range(80)) + ".\nAnd a last line." for _ in range(30)]
    item = " ".join(f"item{i}" for i in range(40))
    rows = [(i, t, "kept") for i, t in enumerate([*prose, prose[0], "$$ ## " * 20, item + " " + prose[1][:60], f"{prose[2][:300]} {KEY} {prose[3][:300]}"])]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("n_chars", F.length("text").cast("long"))
    stages = dict(corpus_pipeline.STAGES)

    def left(stage):
        out = stages[stage](spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        found = out.collect()
        assert {r["row"] for r in found} == {"kept"}
        return {r["doc_id"]: r["text"] for r in found}

    every = {i for i, *_ in rows}
    assert set(left("near copies")) == every - {30}
    assert set(left("benchmark decontamination")) == every - {32}
    assert 31 not in left("quality rules")
    masked = left("secrets")
    assert set(masked) == every and KEY not in masked[33] and masked[5] == prose[5]


def _pairs_of_near_copies(spark, n, length):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(length)) for _ in range(n)]
    rows = [(i + copy * n, text + " more" * copy) for copy in (0, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(8)


def test_near_copies_are_found_in_any_number_of_partitions(spark):
    docs = _pairs_of_near_copies(spark, 200, 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = similarity_join.similar_documents(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["doc_id"], r["component_id"], r["n_links"]) for r in found} == {(i, i % 200, 1) for i in range(400)}


def test_dropping_copies_writes_little_to_disk(spark):
    """Texts without copies are not sent anywhere, and each part of their word runs is sent once."""
    def shuffled():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {p: p.stat().st_size for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data")}

    docs = _pairs_of_near_copies(spark, 1500, 300).where("doc_id < 1550").checkpoint()
    size, before = docs.agg(F.sum(F.octet_length("text"))).first()[0], shuffled()
    corpus_pipeline.drop_copies(spark, docs, "").write.format("noop").mode("overwrite").save()
    written = sum(n for p, n in shuffled().items() if p not in before)
    assert written < 1.5 * size, written / size


def test_common_parts_come_in_pieces_with_their_smallest_set(monkeypatch):
    monkeypatch.setattr(similarity_join, "MOST_PAIRED", 4)
    rng = random.Random(2)
    pairs = sorted((part, rng.randrange(40)) for part, n in enumerate((1, 3, 30, 2, 1, 12, 4, 1, 60)) for _ in range(n))
    want = {}
    for part, each in pairs:
        want.setdefault(part, set()).add(each)
    for step in (1, 2, 5, 7, len(pairs)):
        batches = (pa.record_batch([pa.array(c, pa.int64()) for c in zip(*pairs[i:i + step])], ["part", "set"]) for i in range(0, len(pairs), step))
        got = {}
        for row in (r for b in similarity_join._shared_parts(batches) for r in b.to_pylist()):
            assert row["sets"][0] == row["b"] == min(want[row["part"]]) and row["common"] == (len(want[row["part"]]) > 4)
            got.setdefault(row["part"], set()).update(row["sets"])
        assert got == {part: sets for part, sets in want.items() if len(sets) > 1}
