"""Linking documents whose sets of word n-grams have a high Jaccard similarity.

Documents with equal sets count once. To find out who can be similar to whom,
every set is cut into parts by hash, one part more than two linked sets can
differ in; so linked sets agree in one part at least. Small sets agree in one of their
smallest elements instead. Unlike sets may agree too, so sets with an equal part
are tied only if their bitmaps leave a link possible: every element sets one
bit, and bitmaps never differ in more bits than the sets differ in elements.
Among sets that are tied, an inverted index over the n-grams answers for each
which others share enough of them (T-occurrence search by divide and skip): the
short posting lists are merged and counted, and only what can still reach the
needed overlap is looked up in the long lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.components import connected_components
from gridstat.llm.filters import build_filter, passes
from gridstat.llm.words import BLANK_SEPARATED, Words, mix, run_hashes, run_starts, words
from gridstat.plans.workspace import ensure_checkpoint_dir

BLOCK_SHINGLES = 1 << 21
MISSED = 1e-9
COMMONLY_FILLED = 5
LOG_BITS = 8
MOST_PAIRED = 1024
PAIRS_AT_ONCE = 1 << 20


def shingle_sets(w: Words, length: int) -> list[np.ndarray]:
    """The sorted distinct runs of ``length`` words of each text; a shorter text is one run."""
    hashes, sets = w.hashes(), []
    runs = run_hashes(hashes, length)
    for start, end in zip(w.of[:-1], w.of[1:]):
        n = end - start
        sets.append(np.unique(runs[start:end - length + 1]) if n >= length else run_hashes(hashes[start:end], n) if n
                    else hashes[:0])
    return sets


class Threshold:
    """Similarity of at least ``share`` / ``whole``, in whole numbers."""

    def __init__(self, share: int, whole: int) -> None:
        self.share, self.whole = share, whole

    def bands(self, largest: int) -> np.ndarray:
        """Upper ends of ranges of set sizes; linked sets lie in the same range or in neighbouring ones."""
        ends = [1]
        while ends[-1] < largest:
            ends.append(max(ends[-1] + 1, ends[-1] * self.whole // self.share))
        return np.array([*ends, max(ends[-1] + 1, ends[-1] * self.whole // self.share)])

    def differ(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements that lie in only one of two linked sets with this many elements together."""
        return (self.whole - self.share) * sizes // (self.whole + self.share)

    def least_elements(self, band_ends: np.ndarray) -> np.ndarray:
        """Per size range, how many elements a part must have to count.

        Linked sets usually agree in many parts, so parts with few elements, which
        unlike sets share by chance, can be left out of the many. What is asked for
        leaves linked sets without a common part with a chance below ``MISSED``, as
        good as never and in the order of hash collisions. Small sets have too few
        parts for that and use all (0), or none (-1) where empty parts are common.
        """
        lower = np.concatenate([[1, 1], band_ends[:-2]])
        parts = self.differ(2 * band_ends) + 1
        mean = self.share * lower / (self.whole * parts)
        # Of as many parts as differences, a share of 1 / e is spared on average; count on half of that.
        spared = parts / (2 * math.e)
        least, term, below = np.zeros(len(parts), np.int64), np.exp(-mean), np.exp(-mean)
        for k in range(1, 64):
            least[below ** spared < MISSED] = k
            term = term * mean / k
            below = below + term
        return np.where((least == 0) & (mean < COMMONLY_FILLED), -1, least)

    def linked(self, shared: np.ndarray, together: np.ndarray) -> np.ndarray:
        return self.whole * shared >= self.share * (together - shared)


def _parts(sets: list[np.ndarray], threshold: Threshold) -> list[np.ndarray]:
    """For each set, hashes of its parts, as cut for its own size range and the next one."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return [np.zeros(0, np.uint64) for _ in sets]
    ends = threshold.bands(int(sizes.max()))
    own = np.searchsorted(ends, sizes)
    least = threshold.least_elements(ends)
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    found = []
    for band in (own, own + 1):
        # Sets that cannot differ at all are equal, and found as such.
        differ = threshold.differ(2 * ends[band])
        whole = (differ > 0) & (sizes > 0)
        counts = np.where(whole & (least[band] >= 0), differ + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        cut = counts[of] > 0
        part = ((values[cut] >> np.uint64(33)) * counts[of[cut]].astype(np.uint64) >> np.uint64(31)).astype(np.int64)
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, offsets[of[cut]] + part, mix(values[cut]))
        filled = np.bincount(offsets[of[cut]] + part, minlength=offsets[-1])
        number = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
        label = (np.repeat(band, counts) << 32) + number
        counted = filled >= np.repeat(least[band], counts)
        hashes = mix(sums ^ mix(label.astype(np.uint64) + np.uint64(1)))[counted]
        split = np.split(hashes, np.append(0, np.cumsum(counted))[offsets[1:-1]])
        # Linked small sets share one of their smallest elements: more than these cannot differ.
        for i in np.flatnonzero(whole & (least[band] < 0)):
            first = sizes[i] + 1 - -(-threshold.share * sizes[i] // threshold.whole)
            split[i] = mix(sets[i][:first] + mix(band[i:i + 1].astype(np.uint64)))
        found.append(split)
    return [np.concatenate(pair) for pair in zip(*found)]


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of more than one set, from pairs of part and set in order, with their sets and a hash of these.

    A part of more than ``MOST_PAIRED`` sets is common. It comes in several rows, each
    with its smallest set ``b`` first, so that however many there are, few are held.
    """
    part, sets, goes_on = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in chain(batches, [None]):
        if batch is not None:
            part, sets = np.append(part, batch.column(0).to_numpy()), np.append(sets, batch.column(1).to_numpy())
        if len(part) == 0:
            continue
        new = np.append(True, (part[1:] != part[:-1]) | (sets[1:] != sets[:-1]))
        part, sets = part[new], sets[new]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        counts = np.diff(np.append(starts, len(part)))
        common, several = counts > MOST_PAIRED, counts > 1
        common[0] |= goes_on
        goes_on = bool(common[-1])
        # The last part may go on in the next batch.
        several[-1] &= goes_on or batch is None
        if several.any():
            ends = np.cumsum(np.append(0, counts[several])).astype(np.int32)
            holders = np.add.reduceat(mix(sets.view(np.uint64)), starts)[several].view(np.int64)
            yield pa.record_batch([
                pa.array(part[starts][several]), pa.array(sets[starts][several]), pa.array(holders), pa.array(common[several]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(sets[np.repeat(several, counts)]))],
                ["part", "b", "holders", "common", "sets"])
        rest = slice(starts[-1], starts[-1] + 1 if goes_on else None)
        part, sets = part[rest], sets[rest]


def _bitmaps(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """One bit for every element of each of ``n`` sets, by the element's first ``LOG_BITS`` bits."""
    places = np.unique(of << LOG_BITS | (values >> np.uint64(64 - LOG_BITS)).astype(np.int64))
    bits = np.zeros((n << LOG_BITS) // 64, np.uint64)
    np.bitwise_or.at(bits, places >> 6, np.uint64(1) << (places & 63).astype(np.uint64))
    return bits.reshape(n, -1)


def _tie_groups(group: np.ndarray, sizes: np.ndarray, bits: np.ndarray, threshold: Threshold) -> np.ndarray:
    """For each row the first one of its group that it is tied to, directly or by others; groups lie together."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = np.repeat(np.append(first[1:], len(group)), np.diff(np.append(first, len(group))))
    later = ends - np.arange(len(group)) - 1
    before = np.concatenate([[0], np.cumsum(later)])
    found = [np.zeros((2, 0), np.int64)]
    start = 0
    while start < len(group):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS_AT_ONCE, "right")) - 1)
        a = np.repeat(np.arange(start, stop), later[start:stop])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[start])
        apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        close = apart <= threshold.differ(sizes[a] + sizes[b])
        found.append(np.stack([a[close], b[close]]))
        start = stop
    a, b = np.concatenate(found, axis=1)
    tied = np.arange(len(group))
    while True:
        lower = tied.copy()
        np.minimum.at(lower, b, tied[a])
        np.minimum.at(lower, a, tied[b])
        lower = lower[lower]
        if (lower == tied).all():
            return tied
        tied = lower


def search(sets: list[np.ndarray], queries: list[np.ndarray], threshold: Threshold) -> Iterator[np.ndarray]:
    """For each query, the numbers of the sets linked with it."""
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    grams, at = np.unique(np.concatenate(sets), return_inverse=True)
    # Posting lists one after another; (list, set) pairs in one sorted array serve for lookups too.
    pairs = np.sort(at * n + np.repeat(np.arange(n), sizes))
    postings = pairs % n
    starts = np.searchsorted(pairs, np.arange(len(grams) + 1) * n)
    for query in queries:
        lists = np.searchsorted(grams, query).clip(0, len(grams) - 1)
        lists = lists[grams[lists] == query]
        lengths = starts[lists + 1] - starts[lists]
        needed = -(-threshold.share * len(query) // threshold.whole)
        if len(lists) < needed:
            yield np.zeros(0, np.int64)
            continue
        skipped = min(needed - 1, int(needed / (0.01 * math.log2(lengths.max() + 1) + 1)))
        order = np.argsort(-lengths)
        long, short = lists[order[:skipped]], order[skipped:]
        ends = np.cumsum(lengths[short])
        merged = np.arange(ends[-1]) + np.repeat(starts[lists[short]] - ends + lengths[short], lengths[short])
        shared = np.bincount(postings[merged], minlength=n)
        found = np.flatnonzero(shared >= needed - skipped)
        wanted = long[:, None] * n + found
        place = np.searchsorted(pairs, wanted).clip(0, len(pairs) - 1)
        total = shared[found] + (pairs[place] == wanted).sum(axis=0)
        yield found[threshold.linked(total, len(query) + sizes[found])]


def _compare(part: pd.DataFrame, threshold: Threshold) -> pd.DataFrame:
    """Links between the sets of two blocks, or within one: per set its links, and a set that it is connected to."""
    part = part.drop_duplicates("sets_hash")
    sets = [np.asarray(s).view(np.uint64) for s in part["shingles"]]
    ids, copies = part["sets_hash"].to_numpy(), part["copies"].to_numpy()
    mine = np.flatnonzero(part["block"] == part["first"])
    other = np.flatnonzero(part["block"] == part["second"])
    within = len(part) and part["first"].iloc[0] == part["second"].iloc[0]
    links, group = np.zeros(len(part), np.int64), np.arange(len(part))
    if len(mine) and len(other):
        for query, found in zip(other, search([sets[i] for i in mine], [sets[i] for i in other], threshold)):
            found = mine[found]
            found = found[found != query]
            links[query] += copies[found].sum()
            if not within:
                links[found] += copies[query]
            groups = np.unique(group[np.append(found, query)])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return pd.DataFrame({"sets_hash": ids, "tied_to": ids[group], "links": links})


def similar_documents(documents: DataFrame, length: int = 5, share: int = 8, whole: int = 10, key: str = "doc_id",
                      text: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``key``, ``row`` (a hash of id and text), ``n_shingles``, ``component_id``, ``n_links`` and ``component`` of every row.

    Two documents are linked when their sets of ``length``-word runs have a
    Jaccard similarity of at least ``share`` / ``whole``. ``component_id`` is the
    smallest id reachable by links, the own one included; ``n_links`` counts the
    directly linked documents. ``component`` tells components apart also where ids
    repeat or are NULL; it is NULL for an empty set. Words are separated by spaces and tabs to carriage
    returns, with A-Z in lower case. A text of fewer words is one run; a NULL or
    empty one has an empty set and no links. NULL ids are never smallest unless a
    component has no other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    threshold = Threshold(share, whole)
    key_type = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"),
                            F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("row"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for w in words(batch.column(1), BLANK_SEPARATED):
                sets = shingle_sets(w, length)
                of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                sums = np.zeros(len(sets), np.uint64)
                np.add.at(sums, of, mix(np.concatenate(sets)))
                # Equal sets have equal parts, so the first of a task gives them for all.
                first = []
                for each, hashed in zip(sets, sums.tolist()):
                    first.append(each[:0] if hashed in seen else each)
                    seen.add(hashed)
                parts = _parts(first, threshold)
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                n = w.last - w.first
                bits = _bitmaps(np.concatenate(sets), of, n)
                bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(bits.shape[1] * 8), n, [None, pa.py_buffer(bits.tobytes())])
                yield pa.record_batch([
                    batch.column(0).slice(w.first, n), batch.column(2).slice(w.first, n),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(sums.view(np.int64)), bits.cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))],
                    ["key", "row", "n_shingles", "sets_hash", "bits", "parts"])

    measured = rows.mapInArrow(measure, f"key {key_type}, row long, n_shingles long, sets_hash long, bits binary, "
                               "parts array<long>").checkpoint()
    classes = (measured.where("n_shingles > 0").groupBy("sets_hash")
               .agg(F.min("key").alias("least"), F.min("row").alias("row"), F.count("*").alias("copies"),
                    F.first("n_shingles").alias("size"), F.first("bits").alias("bits")))

    # Every part is sent once, with its set, and most parts end where they arrive, as a single set has them. Near copies
    # share many parts: of those that the same sets have, one is enough.
    parts = measured.where("size(parts) > 0").select(F.explode("parts").alias("part"), "sets_hash")
    shared = (parts.repartition("part").sortWithinPartitions("part", "sets_hash")
              .mapInArrow(_shared_parts, "part long, b long, holders long, common boolean, sets array<long>")
              .dropDuplicates(["b", "holders", "common"]).checkpoint())
    members = shared.where("not common").select("part", F.explode("sets").alias("sets_hash"))

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                group = batch.column(0).to_numpy()
                if len(group) == 0 or group[0] == group[-1]:
                    continue
                # The last group may go on in the next batch.
                rest = int(np.flatnonzero(group != group[-1])[-1]) + 1
                held[-1], following = batch.slice(0, rest), [batch.slice(rest)]
            elif held:
                following = []
            else:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            held = following
            group, sets, size = (table.column(i).to_numpy() for i in range(3))
            bits = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint64).reshape(len(group), -1)
            tied = _tie_groups(group, size, bits, threshold)
            moved = tied != np.arange(len(tied))
            yield pa.record_batch([pa.array(sets[moved]), pa.array(sets[tied[moved]])], ["a", "b"])

    described = members.join(classes.select("sets_hash", "size", "bits"), "sets_hash")
    ties = (described.select("part", "sets_hash", "size", "bits").repartition("part").sortWithinPartitions("part")
            .mapInArrow(tie, "a long, b long"))
    # A part of more sets than can be paired ties them all to the smallest.
    ties = ties.unionByName(shared.where("common").select(F.explode("sets").alias("a"), "b"))
    families = connected_components(ties).checkpoint()

    members = classes.join(families, F.col("sets_hash") == F.col("node")).select(
        "sets_hash", "row", "copies", "size", F.col("component").alias("family"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    members = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("sets_hash"), "blocks").cast("int")).checkpoint()
    bits = build_filter(members, F.xxhash64("row"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits, batch.column(2).to_numpy().view(np.uint64))))
            for w in words(batch.column(1), BLANK_SEPARATED):
                sets = shingle_sets(w, length)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(w.first, w.last - w.first), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["row", "shingles"])

    shingles = rows.select("row", "text", F.xxhash64("row")).mapInArrow(read_sets, "row long, shingles array<long>")
    # A large family is compared block by block: every pair of its blocks meets once.
    meets = (members.join(shingles, "row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "sets_hash", "copies", "shingles"))
    compared = (meets.groupBy("family", "first", "second")
                .applyInPandas(lambda part: _compare(part, threshold), "sets_hash long, tied_to long, links long").checkpoint())
    groups = connected_components(compared.select(F.col("sets_hash").alias("a"), F.col("tied_to").alias("b")))
    links = compared.groupBy("sets_hash").agg(F.sum("links").alias("links"))

    named = (classes.join(groups, F.col("sets_hash") == F.col("node"), "left").join(links, "sets_hash", "left")
             .select("sets_hash", "least", "copies", "links", F.coalesce("component", "sets_hash").alias("component")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    result = named.join(smallest, "component").select(
        F.col("sets_hash").alias("set"), "component", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (measured.join(result, (F.col("sets_hash") == F.col("set")) & (F.col("n_shingles") > 0), "left")
            .select(F.col("key").alias(key), "row", "n_shingles", F.coalesce("component_id", "key").alias("component_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component"))
