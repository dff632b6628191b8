"""Filters of fixed size that tell which values can't be in a table.

A filter keeps rows that match nothing out of a shuffle; a join decides the rest.
It passes every value that is there, and few others while the table has fewer
rows than the filter has bits. With very many rows it lets all pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
_BUCKET_BITS = 32_768  # of a bitmap that Spark builds


def shared_filter(hashes: DataFrame, bits: int = BITS) -> Broadcast:
    """The filter of a table with one column of hashes; ``bits`` is a power of two."""
    place = F.pmod(hashes[hashes.columns[0]], F.lit(bits)) + 1
    bitmaps = (hashes.dropna().groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    filled = np.zeros(bits // 8, np.uint8)
    for row in bitmaps.toLocalIterator():  # never more than the filter's size in all
        begin = (row["bucket"] - 1) * _BUCKET_BITS // 8
        filled[begin:begin + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(filled)


def may_hold(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter's table."""
    at = hashes & (8 * len(filled) - 1)
    return (filled[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def may_be_among(ids: DataFrame, column: str) -> Column:
    """Whether ``column`` may be among the values of ``ids``, a table with one column of the same name."""
    shared = shared_filter(ids.dropna().select(F.xxhash64(column)))

    @F.pandas_udf("boolean")
    def passes(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, hashes.to_numpy(np.int64)))

    return passes(F.xxhash64(column))
