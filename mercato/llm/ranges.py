"""Split an ordered table into ranges whose boundaries are chosen once.

``repartitionByRange`` samples its boundaries anew for every query that uses
it, so two passes over the same table can disagree about which rows belong
together. Here the boundaries are plain values, picked once, that every later
pass shares. There is one value per range, however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_count(df: DataFrame) -> int:
    """As many ranges as the session uses shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending values of the integer column ``key`` that cut it into about equal ranges.

    Every bound is a value that occurs in the column and is the greatest one of
    its range; the last range has no bound. An empty table has no bounds.
    """
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(key, shares, max(10_000, 20 * ranges)).alias("bounds")).first()
    return sorted(set(row["bounds"] or []))


def range_of(key: str, bounds: list[int]) -> Column:
    """Number of the range that holds ``key``, from 0 in ascending order."""
    limits = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def locate(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, keys.to_numpy(np.int64), side="left").astype(np.int32))

    return locate(F.col(key))
