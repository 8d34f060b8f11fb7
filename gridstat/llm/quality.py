"""Judging documents by rules that vote, weighted by how accurate each proves.

Every rule says good (1), bad (-1) or nothing (0) about a document. No labels
are needed: expectation-maximisation estimates each rule's accuracy from how
the rules agree over all documents, and the votes combine into the probability
that a document is good. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstat.plans.workspace import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 5
LEAST_ON_GOOD = 0.98


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words lying in runs of RUN words that occur twice or more; ``hashes`` has one value per word."""
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - RUN),
                       lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)]))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["run"] == x["run"])
                            | F.coalesce(F.get(ordered, i + 1)["run"] == x["run"], F.lit(False)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(RUN), F.coalesce(F.get(s, i + 1) - x, F.lit(RUN)))),
            F.lit(0), lambda total, x: total + x))

    def count(all_runs: Column) -> Column:
        ordered = F.sort_array(F.transform(all_runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        # Most texts repeat nothing; only the others are sorted.
        return F.when(F.size(F.array_distinct(all_runs)) == F.size(all_runs), 0).otherwise(_let(ordered, covered))

    return F.when(F.size(hashes) < RUN + 1, 0).otherwise(_let(runs, count))


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text: words, characters, symbols, repeated lines and words.

    Words are separated by spaces and tabs to carriage returns. A NULL text is
    an empty one, with zeros.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def statistics(t: Column) -> Column:
        trimmed = F.btrim(t, F.lit(BLANKS))
        words = F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(trimmed, "[ \\t-\\r]+"), lambda w: F.xxhash64(w)))
        lines = F.transform(F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
                            lambda x: F.xxhash64(x))
        word_chars = F.char_length(F.translate(t, BLANKS, ""))
        return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            F.regexp_count(t, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.regexp_count(t, F.lit("[!-/:-@\\[-`{-~]")).cast("long").alias("n_marks"),
            _repeated_words(x["words"]).cast("long").alias("n_repeat_words")))

    return _let(text, statistics)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(s: Column) -> dict[str, Column]:
    """What each rule says about a text with the statistics ``s``."""
    words = s["n_words"]
    return {
        "length": _vote(words >= 50, words < 10),
        "word_length": _vote((s["word_chars"] >= 3 * words) & (s["word_chars"] <= 10 * words),
                             (s["word_chars"] < 2 * words) | (s["word_chars"] > 15 * words)),
        "symbols": _vote(50 * s["n_symbols"] <= words, 5 * s["n_symbols"] > words),
        "marks": _vote(16 * s["n_marks"] <= s["word_chars"], 12 * s["n_marks"] > s["word_chars"]),
        "capitals": _vote(10 * s["n_capitals"] <= s["word_chars"], 10 * s["n_capitals"] > 3 * s["word_chars"]),
        "repeated_lines": _vote((s["n_dup_lines"] == 0) & (s["n_lines"] > 1), 10 * s["n_dup_lines"] > 3 * s["n_lines"]),
        "repeated_words": _vote(20 * s["n_repeat_words"] <= words, 5 * s["n_repeat_words"] > words),
    }


def failed(s: Column) -> Column:
    """Too short to judge, or over a fifth of the words lie in repeated runs."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


@dataclass(frozen=True)
class Accuracy:
    """How often a rule that speaks is right about good and about bad documents."""

    on_good: float
    on_bad: float


def estimate(patterns: DataFrame, rules: list[str], rounds: int = 100, tolerance: float = 1e-3
             ) -> tuple[float, dict[str, Accuracy]]:
    """Share of good documents and each rule's accuracies, from counts ``n`` of vote patterns.

    Starts from mostly good documents and rules that are right nine times in
    ten on good ones and every second time on bad ones, as each rule knows only
    one kind of fault. Estimates are smoothed by one right and one wrong vote.
    No rule is taken to be worse than chance or to blame more than one good
    document in fifty, as the rules' limits lie far from ordinary prose. Ends
    when no estimate moves by ``tolerance``. Without documents the start values stay.
    """
    prior, accuracy = 0.8, dict.fromkeys(rules, Accuracy(0.9, 0.5))
    for _ in range(rounds):
        good = probability({r: F.col(r) for r in rules}, prior, accuracy)
        weighted = patterns.withColumn("good", good * F.col("n")).withColumn("bad", F.col("n") - F.col("good"))
        cells = [F.sum(F.when(F.col(r) == vote, F.col(kind)).otherwise(0.0))
                 for r in rules for kind in ("good", "bad") for vote in (1, -1)]
        total, total_good, *sums = weighted.agg(F.sum("n"), F.sum("good"), *cells).first()
        if not total:
            break
        new_prior, new = (total_good + 1) / (total + 2), {}
        for i, r in enumerate(rules):
            good_good, good_bad, bad_good, bad_bad = sums[4 * i:4 * i + 4]
            on_good = max(LEAST_ON_GOOD, (good_good + 1) / (good_good + good_bad + 2))
            new[r] = Accuracy(on_good, max(1 - on_good, (bad_bad + 1) / (bad_good + bad_bad + 2)))
        moved = max(abs(new_prior - prior), *[max(abs(new[r].on_good - accuracy[r].on_good),
                                                  abs(new[r].on_bad - accuracy[r].on_bad)) for r in rules])
        prior, accuracy = new_prior, new
        if moved < tolerance:
            break
    else:
        raise RuntimeError(f"the rules' accuracies have not settled after {rounds} rounds")
    return prior, accuracy


def probability(said: dict[str, Column], prior: float, accuracy: dict[str, Accuracy]) -> Column:
    """Probability that a document with these votes is good."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, vote in said.items():
        a = accuracy[rule]
        odds = odds + (F.when(vote == 1, math.log(a.on_good / (1 - a.on_bad)))
                       .when(vote == -1, math.log((1 - a.on_good) / a.on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def _learn(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, float, dict[str, Accuracy]]:
    """The documents' statistics, kept to save further passes over the texts, and what the rules' votes tell."""
    ensure_checkpoint_dir(documents.sparkSession)
    measured = documents.select(F.col(f"`{key}`").alias("key"), text_statistics(F.col(f"`{text}`")).alias("s")).checkpoint()
    said = votes(F.col("s"))
    patterns = (measured.select(*[v.alias(r) for r, v in said.items()]).groupBy(*said)
                .agg(F.count("*").alias("n")).coalesce(1).checkpoint())
    return measured, *estimate(patterns, list(said))


def _verdict(s: Column, prior: float, accuracy: dict[str, Accuracy]) -> Column:
    return ~failed(s) & (probability(votes(s), prior, accuracy) >= 0.5)


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its ``statistics``, ``failed``, ``quality`` (0 to 1) and ``kept``.

    A document is kept unless it failed outright or is more likely bad than
    good. Equal rows get equal results; NULL and empty texts fail; an empty
    table gives no rows.
    """
    measured, prior, accuracy = _learn(documents, key, text)
    s = F.col("s")
    return measured.select(F.col("key").alias(key), s.alias("statistics"), failed(s).alias("failed"),
                           probability(votes(s), prior, accuracy).alias("quality"),
                           _verdict(s, prior, accuracy).alias("kept"))


def good_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns; texts are measured again rather than shuffled."""
    _, prior, accuracy = _learn(documents, key, text)
    kept = F.element_at(F.transform(F.array(text_statistics(F.col(f"`{text}`"))), lambda s: _verdict(s, prior, accuracy)), 1)
    return documents.where(kept)
