"""Bringing a synced copy back in line with its source.

A sync that follows change times misses deleted rows, and rows changed without a
new time. The repair finds them by checksums: both tables are summed up per
range of keys, first in wide ranges and then, inside those that differ, in
narrow ones. Only rows of narrow ranges that differ are fetched and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import materialize
from mercato.streaming.sync import read_copy, replace_rows

RANGE_WIDTHS = (1_000_000, 1_000)
PUSHED_RANGES = 200


def _checksums(source: DataFrame, copy: DataFrame, **by) -> DataFrame:
    """Groups that differ between two tables, with the number of rows on each side.

    A group is the same if it has as many rows on both sides and their hashes,
    which cover all columns, give the same sum and the same parity.
    """
    (name, value), = by.items()
    # Hashes skip NULL, so which columns are NULL is hashed as well.
    content = F.xxhash64(*source.columns, *[F.col(c).isNull() for c in source.columns])
    sides = [t.select(value.alias(name), content.alias("h"), F.lit(at).alias("at"))
             for at, t in ((1, source), (-1, copy.select(*source.columns)))]
    return (sides[0].unionByName(sides[1]).groupBy(name)
            .agg(F.count_if(F.col("at") > 0).alias("in_source"), F.count_if(F.col("at") < 0).alias("in_copy"),
                 F.bit_xor("h").alias("parity"), F.sum(F.col("at") * F.col("h").bitwiseAND(0x7FFFFFFF)).alias("sum"))
            .filter((F.col("in_source") != F.col("in_copy")) | (F.col("parity") != 0) | (F.col("sum") != 0)))


def _within(rows: DataFrame, key: str, ranges: DataFrame | None, width: int) -> DataFrame:
    """The rows in the given key ranges; a few hundred ranges are pushed down to the scan."""
    if ranges is None:
        return rows
    found = [r["range"] for r in ranges.orderBy("range").limit(PUSHED_RANGES + 1).collect()]
    if not found:
        return rows.limit(0)
    if len(found) <= PUSHED_RANGES:
        # NULL keys form a range of their own.
        inside, rest = F.lit(False), [r for r in found if r is not None]
        while rest:
            end = next((i for i, r in enumerate(rest) if r != rest[0] + i), len(rest))
            inside |= F.col(key).between(rest[0] * width, (rest[0] + end) * width - 1)
            rest = rest[end:]
        return rows.filter(inside | F.col(key).isNull() if None in found else inside)
    return rows.join(ranges, F.floor(F.col(key) / width).eqNullSafe(F.col("range")), "left_semi")


def differing_keys(source: DataFrame, copy: DataFrame, key: str, widths: tuple[int, ...] = RANGE_WIDTHS
                   ) -> tuple[DataFrame, DataFrame]:
    """``(key, change)`` of every key whose rows differ, and the source's rows in the ranges fetched.

    ``change`` is what brings the copy in line: ``insert``, ``update`` or
    ``delete``. Keys are whole numbers; rows that repeat a key are compared together.
    """
    ranges, before = None, 0
    for width in widths:
        ranges = materialize(_checksums(_within(source, key, ranges, before), _within(copy, key, ranges, before),
                                        range=F.floor(F.col(key) / width)).select("range"), "ranges")
        before = width
    fetched = _within(source, key, ranges, before)
    change = (F.when(F.col("in_copy") == 0, "insert").when(F.col("in_source") == 0, "delete").otherwise("update"))
    changes = _checksums(fetched, _within(copy, key, ranges, before), **{key: F.col(key)}).select(
        key, change.alias("change"))
    return materialize(changes, "changes"), fetched


def repair_copy(spark: SparkSession, source: DataFrame, store: str, key: str = "order_id",
                date_col: str = "order_date") -> DataFrame:
    """Make the copy in ``store`` equal to ``source`` and return what was changed.

    The copy is one that ``sync_once`` keeps. Only its months with changed rows
    are written anew, and only if there are any.
    """
    changes, fetched = differing_keys(source, read_copy(spark, store, source.schema), key)
    if not changes.isEmpty():
        keys = changes.select(F.col(key).alias("_changed_key"))
        rows = fetched.join(keys, F.col(key).eqNullSafe(F.col("_changed_key")), "left_semi")
        replace_rows(spark, store, rows, keys, key, date_col, {})
    return changes
