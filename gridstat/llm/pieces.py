"""Encoding text as vocabulary pieces, and decoding it exactly.

Of all ways to write a text as pieces, the most probable one is taken: the
best path over its characters, where pieces' log probabilities add up. A giant
text is split into chunks that are solved apart. A piece may reach into the
next chunk, so each chunk first yields a matrix: the best score for every way
to enter and leave it. These matrices combine associatively, with maximum in
place of sum and sum in place of product; the best way through all of them
then tells each chunk where it begins and ends, and it traces its own pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.plans.workspace import ensure_checkpoint_dir

CHUNK = 1 << 16
REMEMBERED = 1 << 20
SPACE = "▁"


class Vocabulary:
    """The pieces of a SentencePiece model file with their log probabilities.

    A file whose pieces are ranked instead of weighed (byte-pair merges) gets
    probabilities falling with the rank, as word frequencies do. Characters that
    no piece has are written as the pieces of their UTF-8 bytes.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(len(model))]
        scores = [model.get_score(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranked = all(scores[i] == int(scores[i]) for i in plain)
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(len(model)) if model.is_byte(i)}
        #: What each piece stands for.
        self.meaning = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            self.meaning[i] = bytes([byte])
        self.known = {self.pieces[i].replace(SPACE, " "): (-math.log(2 - scores[i]) if ranked else scores[i], i)
                      for i in plain}
        #: The score of each piece, and None for what only begins pieces.
        self.begun = {p[:n]: None for p in self.known for n in range(1, len(p))}
        self.begun |= {p: score for p, (score, _) in self.known.items()}
        self.longest = max(map(len, self.known))
        self.unknown = min(s for s, _ in self.known.values()) - 10
        # Where no piece can lie across, a text falls into parts with solutions of their own.
        apart = not any(re.search("[^ ] |.\n|\n.", p, re.DOTALL) for p in self.known)
        self.parts = re.compile(" *[^ \n]+|\n| +" if apart else "(?s:.+)")
        self.seen: dict[str, list[int]] = {}

    def steps(self, text: str, at: int) -> list[tuple[int, float]]:
        """(end, score) of each piece that can start at ``at``; an unknown character is a step of its own."""
        begun, found, end = self.begun, [], at + 1
        score = begun.get(text[at:end], 0.0)
        # Only pieces have scores below 0.
        if not score:
            found.append((end, self.unknown))
            if score == 0.0:
                return found
        else:
            found.append((end, score))
        size = len(text)
        while end < size:
            end += 1
            score = begun.get(text[at:end], 0.0)
            if score:
                found.append((end, score))
            elif score == 0.0:
                break
        return found

    def path(self, text: str, enter: int, leave: int) -> list[int]:
        """Ids of the best pieces from position ``enter`` to ``leave``."""
        # Room for pieces that reach beyond ``leave``; no way back passes through them.
        best, back = [-math.inf] * (leave + self.longest), [0] * (leave + self.longest)
        best[enter] = 0.0
        for at in range(enter, leave):
            so_far = best[at]
            if so_far > -math.inf:
                for end, score in self.steps(text, at):
                    if so_far + score > best[end]:
                        best[end], back[end] = so_far + score, at
        ids, at = [], leave
        while at > enter:
            part = text[back[at]:at]
            ids += [self.known[part][1]] if part in self.known else [self.bytes[b] for b in reversed(part.encode())]
            at = back[at]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; its words' solutions are remembered."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        ids: list[int] = []
        for part in self.parts.findall(" " + text if text else ""):
            found = self.seen.get(part)
            if found is None:
                found = self.seen[part] = self.path(part, 0, len(part))
            ids += found
        return ids

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores through a chunk of ``size`` characters, from each entry to each exit.

        ``text`` goes on after the chunk as far as a piece can reach. Entry and
        exit number n lie n characters after the chunk's start and end.
        """
        best = np.full((size + self.longest, self.longest), -np.inf)
        for n in range(min(self.longest, size + self.longest)):
            best[n, n] = 0.0
        for at in range(size):
            for end, score in self.steps(text, at):
                np.maximum(best[end], best[at] + score, out=best[end])
        return best[size:size + self.longest].T

    def decode(self, ids) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join(map(self.meaning.__getitem__, ids)).decode()[1:]


@cache
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def ways_through(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """(entry, exit) of each chunk on the best way through all of them, from entry 0 to exit 0."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)]
    for m in matrices:
        reached.append((reached[-1][:, None] + m).max(axis=0))
    way, leave = [], 0
    for before, m in zip(reversed(reached[:-1]), reversed(matrices)):
        enter = int((before + m[:, leave]).argmax())
        way.append((enter, leave))
        leave = enter
    return way[::-1]


def encode_texts(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK
                 ) -> DataFrame:
    """``key``, ``ids`` and ``decoded`` (the text read back from the ids) of every row.

    ``model`` is the path of a SentencePiece model file on the driver; Spark hands
    it to the tasks. Texts longer than ``chunk`` characters are solved in chunks.
    A NULL or empty text has no ids; NULL is read back as empty. Equal texts get
    equal ids.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)
    key_type = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def whole(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(name)
        for part in parts:
            for first in range(0, len(part), 500):
                some = part.iloc[first:first + 500]
                ids = [vocabulary.encode(t) for t in some["text"]]
                yield pd.DataFrame({"key": some["key"], "ids": [np.array(i, np.int32) for i in ids],
                                    "decoded": [vocabulary.decode(i) if i else "" for i in ids]})

    result = f"key {key_type}, ids array<int>, decoded string"
    small = rows.where(F.char_length("text") <= chunk).mapInPandas(whole, result)

    # The number of a giant text's row holds as the rows are written first.
    giants = (rows.where(F.char_length("text") > chunk).select("key", F.concat(F.lit(" "), "text").alias("text"))
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    reach = Vocabulary(model).longest
    last = F.floor((F.char_length("text") - 1) / chunk).cast("int")
    size = F.least(F.lit(chunk), F.char_length("text") - F.col("number") * chunk).cast("int")
    chunks = (giants.select("row", "text", F.explode(F.sequence(F.lit(0), last)).alias("number"))
              .select("row", "number", size.alias("size"),
                      F.substring("text", F.col("number") * chunk + 1, F.lit(chunk + reach)).alias("text"))
              .repartition("row", "number").checkpoint())

    def matrices(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(name)
        for part in parts:
            for row, number, n, t in part.itertuples(index=False, name=None):
                yield pd.DataFrame({"row": [row], "number": [number], "matrix": [vocabulary.transfer(t, n).ravel()]})

    def ways(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number")
        way = ways_through([np.asarray(m).reshape(reach, reach) for m in part["matrix"]])
        return pd.DataFrame({"row": part["row"], "number": part["number"],
                             "enter": [a for a, _ in way], "leave": [b for _, b in way]})

    def trace(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(name)
        for part in parts:
            for row, number, n, t, enter, leave in part.itertuples(index=False, name=None):
                yield pd.DataFrame({"row": [row], "number": [number], "ids": [vocabulary.path(t, enter, n + leave)]})

    way = (chunks.mapInPandas(matrices, "row long, number int, matrix array<double>")
           .groupBy("row").applyInPandas(ways, "row long, number int, enter int, leave int"))
    traced = (chunks.join(way, ["row", "number"]).select("row", "number", "size", "text", "enter", "leave")
              .mapInPandas(trace, "row long, number int, ids array<int>"))

    def read_back(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(decoded=[_vocabulary(name).decode(i) for i in part["ids"]])

    joined = traced.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("number", "ids"))), lambda x: x["ids"])).alias("ids"))
    large = giants.select("row", "key").join(joined, "row").select("key", "ids").mapInPandas(read_back, result)
    return small.unionByName(large).withColumnRenamed("key", key)
