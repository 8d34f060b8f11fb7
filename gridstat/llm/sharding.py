"""A uniform random shuffle of rows into shards of exact sizes.

How many rows each block of the input sends to each shard is drawn first, as
a matrix of hypergeometric counts, just as a uniform shuffle of all rows would
give. Every block then permutes its rows and deals them out by its counts, and
every shard permutes what it received. No step needs all rows in one place,
and shard sizes are exact, not only equal on average.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from ``good + bad`` are good, for totals of any size.

    The inverse of the distribution function over 12 standard deviations on
    either side of the mode; what lies beyond weighs less than rounding.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = 12 * math.sqrt(drawn * (good / total) * (bad / total) * (total - drawn) / max(1, total - 1)) + 12
    k = np.arange(max(low, mode - int(spread)), min(high, mode + int(spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(below, rng.random() * below[-1], "right").clip(0, len(k) - 1)])


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each block to each shard by a uniform shuffle with these shard sizes."""
    rng = np.random.default_rng(seed)
    room, matrix = list(shard_sizes), []
    for size in block_sizes:
        left, free, row = size, sum(room), []
        for shard, places in enumerate(room):
            take = hypergeometric(rng, places, free - places, left) if left else 0
            row.append(take)
            room[shard] -= take
            left, free = left - take, free - places
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot",
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with a shard number from 0 and a gapless position within the shard from 0.

    Every assignment with shard sizes at most one apart is equally likely, up
    to the 64-bit hashes that stand for random numbers. The result depends only
    on the rows and the seed, so a task that runs again after a lost executor
    repeats its part. Fully equal rows get places of their own; NULLs count as
    values; an empty input gives no rows. Columns of the input named as the two
    results are replaced.
    """
    kept = [c for c in rows.columns if c not in (shard, slot)]
    spark = rows.sparkSession

    def draw(salt: str) -> Column:
        nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in kept])
        return F.xxhash64(F.lit(f"{seed} {salt}"), nulls, *[F.col(f"`{c}`") for c in kept])

    source = rows.select(*[F.col(f"`{c}`") for c in kept])
    total = source.count()
    blocks = max(1, -(-total // block_rows), min(total // 256, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    blocked = source.select(row, F.pmod(draw("block"), F.lit(blocks)).cast("int").alias("block"),
                            draw("first").alias("first"), draw("second").alias("second"))

    # One small row per block reaches the driver.
    sizes = dict(blocked.groupBy("block").count().collect())
    order = sorted(sizes)
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([sizes[b] for b in order], shard_sizes, seed)
    ends = [(b, [int(x) for x in np.cumsum(m)]) for b, m in zip(order, matrix)]
    plan = spark.createDataFrame(ends, "block int, ends array<long>")

    # First permutation: places 0 to ends[0] - 1 of a block go to shard 0, and so on.
    place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    sent = (blocked.withColumn("place", place).join(plan, "block")
            .select("row", "second",
                    F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("to")))

    # Second permutation: by a random number, in ranges of it so that no shard is sorted in one task.
    ranges = max(1, -(-total // (shards * block_rows)))
    part = F.floor(F.shiftrightunsigned("second", 33) * F.lit(ranges) / F.lit(float(1 << 31))).cast("int")
    dealt = sent.withColumn("part", part)
    counts = dealt.groupBy("to", "part").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("to").orderBy("part")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("to", "part", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("to", "part").orderBy(F.shiftrightunsigned("second", 33), "second"))
    return (dealt.withColumn("rank", rank).join(offsets, ["to", "part"])
            .select("row.*", F.col("to").alias(shard), (F.col("before") + F.col("rank") - 1).alias(slot)))
