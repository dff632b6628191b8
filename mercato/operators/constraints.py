"""Declared-constraint checks run as bulk Spark jobs.

Parquet tables enforce no keys, uniqueness, checks or references, so each
constraint becomes a job that returns one row per violating row, in one
shape: ``(table_name, rule, kind, row_key)``. SQL NULL rules apply: CHECK,
UNIQUE and FOREIGN KEY let NULL through; NOT NULL and PRIMARY KEY do not.

Repeated values are found by counting per value (combined inside each
partition before the shuffle) and joining the counts back, not by a window
over the value, so a value held by a large share of the rows is never
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_groups(df: DataFrame, groups: DataFrame, keys: dict[str, str], how: str = "left",
                null_safe: bool = False) -> DataFrame:
    """Join rows to ``groups``, which has one row per value; ``keys`` maps columns of ``df`` to its own.

    The hash is a join key too. Without it Spark would reuse the partitioning
    of the aggregation behind ``groups``, and then it can't split the rows of a
    value that holds a large share of ``df``.
    """
    same = [F.col(a).eqNullSafe(F.col(b)) if null_safe else F.col(a) == F.col(b) for a, b in keys.items()]
    return df.join(groups, reduce(lambda x, y: x & y, same, F.hash(*keys) == F.hash(*keys.values())), how)


def with_occurrences(df: DataFrame, cols: Sequence[str], out_col: str = "occurrences",
                     null_safe: bool = True) -> DataFrame:
    """Add how many rows share each row's values of ``cols``.

    With ``null_safe`` NULLs count together as one value; otherwise rows with a
    NULL in ``cols`` get NULL.
    """
    keys = [f"_key{i}" for i in range(len(cols))]
    counts = df.groupBy(*[F.col(c).alias(k) for c, k in zip(cols, keys)]).agg(
        F.count(F.lit(1)).alias(out_col))
    return join_groups(df, counts, dict(zip(cols, keys)), null_safe=null_safe).drop(*keys)


def repeated_rows(df: DataFrame, cols: Sequence[str], out_col: str = "occurrences") -> DataFrame:
    """Rows whose non-NULL values of ``cols`` occur in more than one row, with the count."""
    non_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    present = df.filter(non_null)
    return with_occurrences(present, cols, out_col, null_safe=False).filter(
        F.col(out_col) > 1)


def orphans(child: DataFrame, ref_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (an anti join)."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).filter(
        F.col("_parent_key").isNotNull())
    return child.filter(F.col(ref_col).isNotNull()).join(
        keys, F.col(ref_col) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Rule:
    """One declared constraint of a table."""
    table: str
    name: str
    kind: str
    key: str
    column: str | None = None
    predicate: Column | None = None
    limit: int | None = None
    parent: str | None = None
    parent_key: str | None = None


def _rule_flag(df: DataFrame, rule: Rule, tables: dict[str, DataFrame]
               ) -> tuple[DataFrame, Column]:
    """``df`` with any helper columns the rule needs, and its violation flag."""
    flag_col = f"_flag_{rule.name}"
    if rule.kind == "primary_key":
        df = with_occurrences(df, [rule.key], flag_col)
        return df, F.col(rule.key).isNull() | (F.col(flag_col) > 1)
    if rule.kind == "not_null":
        return df, F.col(rule.column).isNull()
    if rule.kind == "unique":
        df = with_occurrences(df, [rule.column], flag_col, null_safe=False)
        return df, F.col(rule.column).isNotNull() & F.coalesce(F.col(flag_col) > 1, F.lit(False))
    if rule.kind == "length":
        return df, F.coalesce(F.length(rule.column) > rule.limit, F.lit(False))
    if rule.kind == "check":
        return df, ~F.coalesce(rule.predicate, F.lit(True))
    if rule.kind == "foreign_key":
        keys = (tables[rule.parent].select(F.col(rule.parent_key).alias(flag_col))
                .filter(F.col(flag_col).isNotNull()).distinct())
        df = df.join(keys, df[rule.column] == keys[flag_col], "left")
        return df, F.col(rule.column).isNotNull() & F.col(flag_col).isNull()
    raise ValueError(f"unknown constraint kind {rule.kind!r}")


def flag_rules(tables: dict[str, DataFrame], table: str, rules: Sequence[Rule]) -> DataFrame:
    """``table`` with a ``broken`` column: the (rule, kind) pairs each row violates.

    Each rule is evaluated per row: repeated values through per-value counts
    and references through a join to the distinct parent keys, so no join
    multiplies rows that share a key.
    """
    df = tables[table]
    original = df.columns
    broken = []
    for rule in (r for r in rules if r.table == table):
        df, flag = _rule_flag(df, rule, tables)
        broken.append(F.when(flag, F.struct(F.lit(rule.name).alias("rule"),
                                            F.lit(rule.kind).alias("kind"))))
    arr = F.array_compact(F.array(*broken)) if broken else F.array()
    return df.select(*original, arr.alias("broken"))
