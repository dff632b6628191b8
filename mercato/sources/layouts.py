"""Parquet copies laid out by several columns at once, so that a read by any of them skips most files.

A copy sorted by date is quick to read by date only: every file holds all
customers. Here each column's values are cut into 256 about equal ranges, and
the bits of the range numbers are interleaved into one sort key. Rows that are
near each other in every column then share a file, and each file covers a narrow
range of each. The least and greatest values per file are kept beside the copy;
a read looks there first and opens only files that can hold what it wants.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_BITS = 8


def _range_number(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` (fewer than 256) lie below ``value``; 0 for NULL.

    A binary search written as one expression: eight comparisons for each row.
    """
    if not bounds:
        return F.lit(0)
    limits = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(RANGE_BITS))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(limits, at + step - 1) < value, step).otherwise(0))


def with_interleaved_key(df: DataFrame, cols: list[str], key_col: str) -> DataFrame:
    """Add the interleaved key of ``cols``, which hold numbers, dates or timestamps."""
    shares = [i / (1 << RANGE_BITS) for i in range(1, 1 << RANGE_BITS)]
    found = df.agg(*[F.percentile_approx(c, shares, 10_000) for c in cols]).first()
    numbers = [f"{key_col}{i}" for i in range(len(cols))]
    ranged = df.withColumns({n: _range_number(F.col(c), sorted(set(bounds or [])))
                             for n, c, bounds in zip(numbers, cols, found)})
    bits = [F.shiftleft(F.shiftright(n, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(cols) + i)
            for i, n in enumerate(numbers) for bit in range(RANGE_BITS)]
    return ranged.withColumn(key_col, reduce(Column.__add__, bits)).drop(*numbers)


def write_interleaved(df: DataFrame, cols: list[str], path: str, num_files: int) -> None:
    """Write ``df`` to ``path`` in about ``num_files`` files, each with a narrow range of every column in ``cols``.

    A hash of the row comes after the key, so that rows which agree in all of
    ``cols`` can still be spread over several tasks. Rows with NULLs stay in the copy.
    """
    (with_interleaved_key(df, cols, "_key")
     .repartitionByRange(num_files, "_key", F.xxhash64(*df.columns)).sortWithinPartitions("_key")
     .drop("_key").write.mode("errorifexists").parquet(f"{path}/rows"))
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    limits = [f(c).alias(f"{name}_{c}") for c in cols for name, f in (("least", F.min), ("greatest", F.max))]
    (written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *limits)
     .coalesce(1).write.mode("errorifexists").parquet(f"{path}/limits"))


def files_with(spark: SparkSession, path: str, wanted: dict[str, tuple[Any, Any]]) -> list[str]:
    """Names of the files that can hold rows whose columns lie in the ``wanted`` ranges (ends included)."""
    limits = spark.read.parquet(f"{path}/limits")
    for col, (lo, hi) in wanted.items():
        limits = limits.where((F.col(f"greatest_{col}") >= F.lit(lo)) & (F.col(f"least_{col}") <= F.lit(hi)))
    return sorted(r["file"] for r in limits.select("file").collect())


def read_interleaved(spark: SparkSession, path: str, schema: T.StructType, wanted: dict[str, tuple[Any, Any]]) -> DataFrame:
    """Rows of a copy made by ``write_interleaved`` whose columns lie in the ``wanted`` ranges (ends included).

    ``wanted`` maps one or more of the copy's layout columns to a least and a greatest value.
    """
    files = [f"{path}/rows/{name}" for name in files_with(spark, path, wanted)]
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(reduce(Column.__and__, [F.col(c).between(F.lit(lo), F.lit(hi)) for c, (lo, hi) in wanted.items()]))
