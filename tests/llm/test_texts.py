"""Operators on texts against plain brute-force versions. All texts, secrets included, are made up here."""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridstat.llm import (decontamination, language_model, licenses, pages, pieces, quality, resampling, secrets,
                          sharding, similarity_join)
from gridstat.llm.words import words

SCHEMA = "doc_id long, text string, key string, n_words int, kept string"
ODD = [None, "", " \n\t", "one", "Ünïcode wörds ▁ 漢字 and\x0btabs", "same same", "same same"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


def _plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _documents(spark, texts):
    """Texts numbered from 0, with columns named as those that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    out = list(ODD)
    for size in (3, 12, 40, 90, 200, 600):
        for _ in range(4):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for edits in (0, 0, 1, size // 40, size // 15):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("length, share, block", [(3, 90, 1 << 21), (5, 80, 300)])
def test_similar_documents(spark, texts, length, share, block):
    sets = []
    for t in texts:
        w = _blank_words(t)
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    root, links = list(range(len(texts))), Counter()

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = similarity_join.similar_documents(_documents(spark, texts), length, share, 100, block_shingles=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == {
        i: (len(s), find(i), links[i]) for i, s in enumerate(sets)}


def test_contamination(spark, texts):
    rng = random.Random(5)
    items = [" ".join(f"b{rng.randrange(50)}" for _ in range(n)) for n in (30, 13, 12, 5, 1, 20)] + [None, "", "--"]
    parts = [i.split() for i in items if i]
    docs = texts + [" ".join(["pad"] * 5 + parts[0][4:20] + ["pad"] + parts[1]), items[3].upper() + "; " + items[2],
                    " ".join(parts[5][:12]), items[0] + " " + items[0]]
    want = {}
    for i, t in enumerate(docs):
        w, hit, found = _plain_words(t), set(), set()
        for k, item in enumerate(items):
            words = _plain_words(item)
            n = min(13, len(words))
            windows = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} if words else set()
            for a in range(len(w) - n + 1 if words else 0):
                if tuple(w[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add(str(k))
        want[i] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contamination(_documents(spark, docs), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want


def test_secrets_in_layers():
    key = "AKIA" + "Q7" * 8
    hidden = [f"x {key} y", "see " + "".join(f"%{b:02x}" for b in key.encode()) + " end",
              "see " + "".join(f"\\u{ord(c):04x}" for c in key) + " end",
              "see " + base64.b64encode(f"the key is {key} ok".encode()).decode() + " end",
              "see " + base64.b64encode(gzip.compress(base64.b64encode(f"my {key} twice".encode()))).decode() + " end"]
    for text in hidden:
        plain, every = secrets.find_secrets(text)
        assert [k for *_, k in every] == ["access"], text
        assert (plain == every) == (key in text)
        assert key not in secrets.masked(text, every, "#") and secrets.masked(text, every, "#").endswith(text[-2:])
    assert secrets.find_secrets("token: secret: abcdefghijklmn")[0] == []
    assert secrets.find_secrets('Api_Key = "abcdefghijkl"')[0] == [(0, 23, "assign")]


def test_secrets_compressed_twice_at_any_level_and_in_wrapped_lines():
    # A made-up key, and words that fill lines.
    key, filler = "AKIA" + "Q7" * 8, " ".join(str(i * i) for i in range(90))
    packed = [gzip.compress(zlib.compress(f"my {key} ok".encode())), *(zlib.compress(f"my {key} ok".encode(), n) for n in range(10))]
    texts = ["see " + base64.b64encode(p).decode() + " end" for p in packed]
    long = [f"{filler} {key} {filler}".encode(), zlib.compress(f"{filler} {key} {filler}".encode())]
    for lines in (base64.encodebytes(x).decode() for x in long):
        texts += [f"see\n{lines}\nend", f"see\n{lines}end", "see\r\n  " + lines.replace("\n", "\r\n  ") + "end"]
    for text in texts:
        plain, every = secrets.find_secrets(text)
        assert not plain and "access" in [k for *_, k in every], text
        left = secrets.masked(text, every, "#")
        assert left.startswith("see") and left.endswith("end") and len(left) < 20, left


def test_secret_columns(spark):
    rows = _documents(spark, [*ODD, "pässword token=abcdefabcdefabcdef0 "]).select(
        "doc_id", secrets.secret_spans(F.col("text")).alias("s"), secrets.mask_secrets(F.col("text"), "#").alias("m"))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert all(not got[i]["s"]["spans"] and got[i]["m"] == t for i, t in enumerate(ODD))
    assert [tuple(s) for s in got[len(ODD)]["s"]["plain"]] == [(9, 34, "assign"), (15, 34, "hex")]
    assert got[len(ODD)]["m"] == "pässword # "


def test_quality(spark, texts):
    repeated = " ".join(["a b c d e f"] * 9)
    docs = texts + [repeated, "$$$ ".join(f"word{i}" for i in range(60)), "x y\nx y\n\nz\n \n \nx y"]
    got = {r["doc_id"]: r for r in quality.judge(_documents(spark, docs)).collect()}
    for i, t in enumerate(docs):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        count = Counter(runs)
        repeats = {k + d for k, r in enumerate(runs) if count[r] > 1 for d in range(5)}
        lines = [x for x in (t or "").split("\n") if _blank_words(x)]
        s = got[i]["statistics"]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))
        assert got[i]["failed"] == (len(w) < 10 or 100 * len(repeats) > 20 * len(w))
    assert not got[len(texts)]["kept"]
    good = quality.good_documents(_documents(spark, docs))
    assert good.columns == SCHEMA.replace(",", "").split()[::2]
    assert {r["doc_id"] for r in good.collect()} == {i for i, r in got.items() if r["kept"]}


@pytest.mark.parametrize("numbered", [1 << 20, 20])
def test_language_model(spark, texts, numbered):
    held_out = F.col("doc_id") % 5 == 2
    got = {r["doc_id"]: r for r in language_model.score_texts(_documents(spark, texts), held_out, numbered_words=numbered,
                                                             part_tokens=2000).collect()}
    tokens = [[*_blank_words(t), None] for t in texts]
    train = [t for i, t in enumerate(tokens) if i % 5 != 2]
    c = Counter(w for t in train for w in t)
    total, types, once = sum(c.values()), len(c), max(1, sum(n == 1 for n in c.values()))
    # Every word of the training texts counts by itself, however few have numbers.
    known = set(c)
    name = lambda w: w if w in known else "?"
    pairs = Counter((name(a), name(b)) for t in train for a, b in zip([None, *t], t))
    single = Counter()
    for w, n in c.items():
        single[name(w)] += n
    alone = {w: (single[w] + (once if w == "?" else 0)) / (total + once) for w in {*known, "?"}}
    factors = language_model.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, 7)], float))

    def seen(a, b):
        n = pairs[a, b]
        return n * (factors[n - 1] if n <= 5 else 1) / (single[a] + 1)

    after = {a: [b for b in alone if pairs[a, b]] for a in alone}
    weight = {a: (1 - sum(seen(a, b) for b in after[a])) / (1 - sum(alone[b] for b in after[a]))
              for a in alone if len(after[a]) < len(alone)}
    for a in weight:
        assert math.isclose(sum(seen(a, b) if pairs[a, b] else weight[a] * alone[b] for b in alone), 1)
    for i, t in enumerate(tokens):
        score = 0.0
        for a, b in zip([None, *t], t):
            x, y = name(a), name(b)
            score += math.log10(seen(x, y) if pairs[x, y] else weight[x] * alone[y])
            score += math.log10((c[b] or once) / (single["?"] + once)) if y == "?" else 0
        base = sum(math.log10((c[w] + 1) / (total + types + 1)) for w in t)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(c[w] > 0 for w in t), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isclose(r["score"], score, rel_tol=1e-9)


def test_a_slice_sends_each_bigram_once():
    numbered = language_model.Numbered(np.array([language_model.END]), np.array([300]), 60300, 3, 1)
    schema = pa.schema([("part", pa.int64()), ("n", pa.binary())])
    batch = pa.record_batch([pa.array(range(300)), pa.array(["a b " * 100] * 300), pa.array([i % 3 == 0 for i in range(300)])],
                            ["key", "text", "held_out"])
    sent = pa.Table.from_batches(language_model._spread(numbered, 4, schema, iter([batch])))
    # After the start, a b, b a, and the end.
    assert sorted(language_model._unpacked(sent["n"].drop_null(), np.int32)[0].tolist()) == [200, 200, 99 * 200, 100 * 200]


def test_shards(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else i % 3, "s") for i in range(1003)], "doc_id long, x int, shard string")
    out = sharding.shuffle_into_shards(rows, 8, seed=1, block_rows=100).collect()
    assert {r["doc_id"]: r["x"] for r in out} == {r["doc_id"]: r["x"] for r in rows.collect()} and len(out) == 1003
    sizes = Counter(r["shard"] for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sorted(sizes) == list(range(8))
    assert all(sorted(r["slot"] for r in out if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_hypergeometric_has_the_right_moments():
    rng = np.random.default_rng(0)
    draws = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(draws) - 30) < 0.3 and abs(np.var(draws) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5
    assert abs(sharding.hypergeometric(rng, 10**12, 10**12, 10**10) - 5 * 10**9) < 10**6


def test_pieces_round_trip_and_chunks(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = [*texts, "a" * 900, "line one\n\n  line   two \n", "漢" * 300 + " words " * 40]
    whole = {r["doc_id"]: r for r in pieces.encode_texts(_documents(spark, docs), model).collect()}
    assert all(whole[i]["decoded"] == (t or "") for i, t in enumerate(docs))
    vocabulary = pieces.Vocabulary(model)
    price = lambda ids: sum({i: s for s, i in vocabulary.known.values()}.get(i, 0.0) for i in ids)
    chunked = {r["doc_id"]: r for r in pieces.encode_texts(_documents(spark, docs), model, chunk=64).collect()}
    for i, t in enumerate(docs):
        assert chunked[i]["decoded"] == (t or "")
        assert math.isclose(price(chunked[i]["ids"]), price(whole[i]["ids"]), abs_tol=1e-6)


def test_best_path_beats_every_other(spark):
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def best(text):
        return max((vocabulary.known[text[:n]][0] + best(text[n:]) for n in range(1, len(text) + 1)
                    if text[:n] in vocabulary.known), default=-math.inf) if text else 0.0

    scores = {i: s for s, i in vocabulary.known.values()}
    for text in (" internation", " thereof", "    x", " abcabc"):
        assert math.isclose(sum(scores[i] for i in vocabulary.path(text, 0, len(text))), best(text))


def test_licenses(spark):
    mit = licenses.NOTICES["mit"]
    docs = [*ODD, "Released under the MIT License. Again: Under the MIT-license", "x " + mit, mit.replace("copy", "clone"),
            "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0", "permission is hereby granted free of charge"]
    got = {r["doc_id"]: r for r in licenses.license_notices(_documents(spark, docs)).collect()}
    n = len(ODD)
    assert all(got[i]["n_words"] == len(_plain_words(t)) for i, t in enumerate(docs))
    assert [tuple(p) for p in got[n]["phrases"]] == [(1, "mit"), (6, "mit")]
    assert [x["label"] for x in got[n + 1]["notices"]] == ["mit"] and got[n + 1]["score"] == 1
    assert [x["label"] for x in got[n + 2]["notices"]] == ["mit"] and got[n + 2]["score"] < 1
    assert [[p["label"] for p in got[n + k]["phrases"]] for k in (3, 4, 5)] == [["apache-2"], ["cc-by-nc"], []]
    assert got[n + 5]["notices"] == [] and 0 < got[n + 5]["score"] < 0.6
    assert all(got[i]["score"] == 0 for i in range(n))


def test_sibling_licenses_are_told_apart(spark):
    gpl = licenses.NOTICES["gpl-3-or-later"]
    gnu = "licensed under the GNU General Public License, version "
    cc = "licensed under a Creative Commons Attribution{} 4.0 International License"
    docs = {cc.format(""): ["cc-by"], cc.format("-NonCommercial"): ["cc-by-nc"], cc.format("-ShareAlike"): ["cc-by-sa"],
            cc.format("-NonCommercial-NoDerivatives"): ["cc-by-nc-nd"], gnu + "2": ["gpl-2"], gnu + "3": ["gpl-3"], gnu + "4": [],
            gpl: ["gpl-3-or-later"], gpl.replace("version 3", "version 2"): ["gpl-2-or-later"],
            gpl.replace("General", "Lesser General"): ["lgpl-3-or-later"], gpl.replace("General", "Affero General"): ["agpl-3-or-later"],
            gpl.replace("program", "tool").replace("hope", "belief"): ["gpl-3-or-later"],
            cc.format("-NonCommercial").replace("4.0 International", "3.0 Unported"): ["cc-by-nc"],
            cc.format("-NonCommercial-NoDerivs"): ["cc-by-nc-nd"],
            gnu.replace(", version ", " v3"): ["gpl-3"], gnu.replace(", version ", " v2"): ["gpl-2"],
            f"{gnu}2 x and {cc.format('')}": ["gpl-2", "cc-by"]}
    got = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in licenses.license_notices(_documents(spark, list(docs))).collect()}
    assert [got[i] for i in range(len(docs))] == list(docs.values())


def test_each_quoted_notice_has_its_place(spark):
    mit = licenses.NOTICES["mit"]
    size, pad = len(_plain_words(mit)), " ".join(["pad"] * 50)
    (row,) = licenses.license_notices(_documents(spark, [f"a b {mit} {pad} {mit}"])).collect()
    assert [(n["start"], n["end"], n["label"], n["covered"]) for n in row["notices"]] == [
        (2, 2 + size, "mit", 1), (52 + size, 52 + 2 * size, "mit", 1)]


def test_pages(spark):
    article = ("<!-- <p>no</p> --><nav><ul><li>menu</li></ul></nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four<br>five"
               "<div class='ad'>buy<div>now</div></div><script>if (a<b) '</p>'</script></p><form>mail</form><section id=comments>"
               "<p>nice</p></section></article><footer>&copy;</footer>")
    plain = "<body><p>Site name</p><p>{}</p><p>All rights reserved</p></body>"
    rows = [(1, "http://a/x/1", article), (2, "http://b/x/1", plain.format("first")), (3, "http://b/x/2", plain.format("second")),
            (4, None, None), (5, "http://c/", ""), (6, None, "<p>lone")]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts[1] == "A & B\none two three\nfour five"
    assert (texts[4], texts[5], texts[6]) == ("", "", "lone")
    assert pages.own_lines(["Site", "first", "End"], ["Site", "second", "more", "End"]) == ["first"]


def test_copies_of_a_page_keep_their_text(spark):
    plain = "<body><p>Site name</p><p>{}</p><p>All rights reserved</p></body>"
    long = " ".join(f"word{i}" for i in range(99))
    rows = [(1, "http://b/x?a=1", plain.format("first")), (2, "http://b/x?a=2", plain.format("first")),
            (2, "http://b/x?a=2", plain.format("first")), (3, "http://b/y", plain.format("second")),
            (4, "http://c/x?a=1", plain.format(long + "<p>3 visits")), (5, "http://c/x?a=2", plain.format(long + "<p>4 visits"))]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert sorted((r["page_id"], r["text"]) for r in got if r["page_id"] < 4) == [(1, "first"), (2, "first"), (2, "first"), (3, "second")]
    assert all(long in r["text"] for r in got if r["page_id"] > 3)


def test_one_document_of_each_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, b + " more"), (7, c), (7, a + " x"), (None, c), (8, ""), (1, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str)
    assert [k for k in kept if k[1] not in (b, b + " more")] == sorted([(1, a), (7, c), (8, ""), (1, "other words")], key=str)
    assert len(kept) == 5


def test_resampling_learns_held_out_labels(spark):
    rng = random.Random(1)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}" for i in range(20)]
    docs = [" ".join(rng.choice(bad if i % 4 == 0 and rng.random() < 0.3 else good) for _ in range(80)) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)], "doc_id long, quality int")
    drawn = {r["doc_id"] for r in resampling.resample(_documents(spark, docs), labels, "quality = 1").collect()}
    assert len(drawn) == 900
    assert sum(i % 4 != 0 for i in drawn if i >= 600) >= 0.97 * 450


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (similarity_join.similar_documents(none), decontamination.contamination(none, benchmark), quality.judge(none),
                   language_model.score_texts(none, F.lit(False)), sharding.shuffle_into_shards(none, 4),
                   pieces.encode_texts(none, model), licenses.license_notices(none), quality.good_documents(none),
                   pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
                   resampling.resample(none, labels, "quality = 1")):
        assert result.count() == 0
