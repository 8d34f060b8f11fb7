"""Finding licence notices in text with a generalised suffix automaton.

The automaton accepts every run of words of every notice. Reading a text
through it gives, word by word, the longest run ending there that some notice
contains (the matching statistics). Long runs are then chained, in order, into
the part of the notice that the text covers, so a notice is found with words
changed, added or left out. Of notices found in one place the best covered one
counts, and only with the words that tell it from its siblings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.license_texts import NOTICES, PHRASES, TELLING
from gridstat.llm.words import ALPHANUMERIC, words

SHORTEST_RUN = 3
LEAST_LINK = 4
LEAST_COVERED = 0.6
LARGEST_GAP = 40


class SuffixAutomaton:
    """Every run of words of several texts; ``ends[state]`` has where the state's run first ends in each text."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [{}]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, at)
        # Runs that end a state's run end where it does.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, at in self.ends[state].items():
                above[number] = min(at, above.get(number, at))

    def _add(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run of ``state`` and ``word`` alone, taken out of ``target``."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = (target if self.length[target] == self.length[state] + 1
                              else self._split(state, word, target))
        return new

    def read(self, text: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run ending there."""
        state = length = 0
        for word in text:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Notices:
    """The notices and phrases to look for, ready for reading texts."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str], telling: dict[str, list[list[str]]]) -> None:
        self.labels = [*phrases, *notices]
        self.phrases = len(phrases)
        hashes = self._hashes([*phrases.values(), *notices.values()])
        signs = [[self._hashes(one_of) for one_of in telling.get(label, [])] for label in self.labels]
        self.vocabulary = np.unique(np.concatenate([*hashes, *(h for sign in signs for one_of in sign for h in one_of)]))
        self.lengths = [len(h) for h in hashes]
        self.automaton = SuffixAutomaton([np.searchsorted(self.vocabulary, h).tolist() for h in hashes])
        self.telling = [[[np.searchsorted(self.vocabulary, h).tolist() for h in one_of] for one_of in sign] for sign in signs]
        # The phrases that end each state's run: (phrase, its length).
        self.ending: list[list[tuple[int, int]]] = [[] for _ in self.automaton.length]
        whole = {}
        for number in range(self.phrases):
            *_, (state, _) = self.automaton.read(np.searchsorted(self.vocabulary, hashes[number]).tolist())
            whole.setdefault(state, []).append((number, self.lengths[number]))
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            self.ending[state] = self.ending[self.automaton.link[state]] + whole.get(state, [])

    @staticmethod
    def _hashes(texts: list[str]) -> list[np.ndarray]:
        return [w.hashes()[w.of[i]:w.of[i + 1]] for w in words(pa.array(texts, pa.string()), ALPHANUMERIC)
                for i in range(w.last - w.first)]

    def scan(self, known: list[int], at: int, places: list, runs: list) -> None:
        """Collect phrases and long runs from consecutive known words that start at word ``at``."""
        before = (0, 0)
        for i, (state, length) in enumerate([*self.automaton.read(known), (0, 0)]):
            if length <= before[1] and before[1] >= LEAST_LINK:
                runs.append((at + i - before[1], before[1], before[0]))
            for number, size in self.ending[state]:
                if size <= length:
                    places.append((at + i - size + 1, number))
            before = (state, length)

    def covered(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
        """Places where runs cover parts of a notice in order.

        Each has (words covered, notice, start and end in the text, words left of the notice after it).
        """
        chains: dict[int, tuple[int, int, int, int]] = {}
        done = []
        for start, length, state in runs:
            for number, last in self.automaton.ends[state].items():
                if number < self.phrases:
                    continue
                begin, end, place, words = chains.get(number, (start, start, -1, 0))
                first = last - length + 1
                if first <= place - length or start - end > LARGEST_GAP or last <= place:
                    if words:
                        done.append((words, number, begin, end, self.lengths[number] - 1 - place))
                    begin, place, words = start, -1, 0
                words += min(length, last - place)
                chains[number] = (begin, start + length, last, words)
        return done + [(words, n, begin, end, self.lengths[n] - 1 - place) for n, (begin, end, place, words) in chains.items()]

    def quoted(self, places: list[tuple[int, int, int, int, int]], text: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(start, end, notice, part covered) of the notices that a text quotes, the best covered one of each place."""
        kept: list[tuple[int, int, int, float]] = []
        for size, number, start, end, left in sorted(places, key=lambda p: (-p[0], -p[0] / self.lengths[p[1]], p[1:])):
            share = min(1.0, size / self.lengths[number])
            if share < LEAST_COVERED or any(start < b and a < end for a, b, *_ in kept):
                continue
            # Telling words at the end may stand apart from the last run.
            near = text[start:end + left + 1].tolist()
            if all(any(near[i:i + len(t)] == t for t in one_of for i in range(len(near))) for one_of in self.telling[number]):
                kept.append((start, end, number, share))
        return sorted(kept)


@cache
def _standard() -> Notices:
    return Notices(NOTICES, PHRASES, TELLING)


def license_notices(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: ``n_words``, ``phrases`` (start, label) in order, ``notices``, ``score``.

    ``phrases`` has every place where a licence is named; ``notices``
    (start, end, label, covered) every place that covers at least three fifths of a
    standard wording, from its first word to the one after its last, and
    ``score`` the largest part covered of any phrase or wording. Words are runs of
    digits, ASCII letters in either case and non-ASCII characters. NULL and empty
    texts have no words, phrases or notices, and score 0.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _standard()
        vocabulary = notices.vocabulary
        for batch in batches:
            for w in words(batch.column(1), ALPHANUMERIC):
                hashes = w.hashes()
                ids = np.searchsorted(vocabulary, hashes).clip(0, len(vocabulary) - 1)
                known = np.concatenate([[False], vocabulary[ids] == hashes, [False]])
                ids[~known[1:-1]] = -1
                # Stretches of known words; a text's end also ends a stretch.
                cuts = np.union1d(np.flatnonzero(known[1:] != known[:-1]), w.of)
                starts, sizes = cuts[:-1], np.diff(cuts)
                real = (sizes >= SHORTEST_RUN) & known[1:][starts]
                found: dict[int, tuple[list, list]] = {}
                for start, size in zip(starts[real].tolist(), sizes[real].tolist()):
                    of = int(np.searchsorted(w.of, start, "right")) - 1
                    places, runs = found.setdefault(of, ([], []))
                    notices.scan(ids[start:start + size].tolist(), start - int(w.of[of]), places, runs)
                rows = []
                for i in range(w.last - w.first):
                    places, runs = found.get(i, ((), ()))
                    covered = notices.covered(runs) if runs else []
                    quoted = notices.quoted(covered, ids[w.of[i]:w.of[i + 1]])
                    rows.append(([{"start": s, "label": notices.labels[n]} for s, n in sorted(places)],
                                 [{"start": a, "end": b, "label": notices.labels[n], "covered": c} for a, b, n, c in quoted],
                                 max([1.0 if places else 0.0, *(min(1.0, c[0] / notices.lengths[c[1]]) for c in covered)])))
                yield pa.record_batch([
                    batch.column(0).slice(w.first, w.last - w.first), pa.array(w.counts.astype(np.int64)),
                    pa.array([r[0] for r in rows], pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))),
                    pa.array([r[1] for r in rows], pa.list_(pa.struct(
                        {"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "covered": pa.float64()}))),
                    pa.array([r[2] for r in rows], pa.float64())], ["key", "n_words", "phrases", "notices", "score"])

    schema = (f"key {key_type}, n_words long, phrases array<struct<start:long,label:string>>, "
              "notices array<struct<start:long,end:long,label:string,covered:double>>, score double")
    return documents.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(scan, schema).withColumnRenamed("key", key)
