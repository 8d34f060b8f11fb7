"""A membership filter of fixed size for thinning rows before a join.

The filter has ``2**LOG_BITS`` bits whatever the number of keys, so it can
always be sent to every task. It never misses a key; rows that pass by chance
fall out of the exact join that follows. More keys only make it pass more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_BITS = 24


def build_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """The filter of a 64-bit hash column; the driver gets at most 2**18 words of 64 bits."""
    place = F.shiftrightunsigned(key, 64 - LOG_BITS)
    words = (keys.select(place.alias("place")).where("place is not null")
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).collect())
    bits = np.zeros(1 << (LOG_BITS - 6), np.uint64)
    for word, value in words:
        bits[word] = value & 0xFFFFFFFFFFFFFFFF
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be among the keys."""
    place = hashes >> np.uint64(64 - LOG_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_be_among(bits: np.ndarray, key: Column) -> Column:
    """``passes`` for a 64-bit hash column without NULLs."""
    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(passes(bits, hashes.to_numpy().view(np.uint64)))

    return test(key)
