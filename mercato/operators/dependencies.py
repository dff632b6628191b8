"""Which columns of a flat table decide others, and which identify a row.

A flat table repeats what it knows about its entities, so some columns follow
from others. Both searches look at all rows. They count value combinations in
parts of the table and add up the counts, so neither a frequent value nor a
large table lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.constraints import join_groups
from mercato.session import materialize, spread_out

TRIED_ROWS = (2_000, 50_000, 1_000_000)  # by which column sets are ruled out, step by step
FEW_VALUES = 5_000  # up to which a column's value pairs are counted in parts of the table
FREQUENT_ROWS = 50_000  # beyond which the rows of one value are not brought together
GROUP_ROWS = 200_000  # brought together in one group, about
PART_ROWS = 500_000  # counted at once


def _coded(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``columns`` as numbers ``c0``, ``c1``, ... with 0 for NULL, and how many lines hold each number.

    Numbers are hashes of the texts. They are taken anew in the rare case that two
    texts of a column share one or a text has 0, so equal numbers always mean equal texts.
    """
    for seed in count():
        codes = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), F.col(c))) for c in columns]
        texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        each = [texts.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(i).alias("at"), code.alias("code"), "n", ((code == 0) & F.col(c).isNotNull()).alias("like_null"))
                for i, (c, code) in enumerate(zip(columns, codes))]
        held = materialize(reduce(DataFrame.union, each).groupBy("at", "code").agg(
            F.sum("n").alias("n"), ((F.count(F.lit(1)) > 1) | F.max("like_null")).alias("shared")), "coded_values")
        if held.filter("shared").isEmpty():
            return texts.select(*[code.alias(f"c{i}") for i, code in enumerate(codes)]), held


def _together(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The value pairs of two columns, as places in their lists of values, and the rows of each; none with NULL."""
    (a, a_values), (b, b_values) = left, right
    both, size = a * len(b_values) + b, len(a_values) * len(b_values)
    if size <= 4 * len(both):
        n = np.bincount(both, minlength=size)
        found = np.flatnonzero(n)
        n = n[found]
    else:
        found, n = np.unique(both, return_counts=True)
    a, b = np.divmod(found, max(1, len(b_values)))
    known = (a_values[a] != 0) & (b_values[b] != 0)
    return a[known], b[known], n[known]


def _per_value(at: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value of one column: its rows, the most with one value of the other, and how many values that has."""
    most = np.zeros(size, np.int64)
    np.maximum.at(most, at, n)
    return np.bincount(at, n, size).astype(np.int64), most, np.bincount(at, minlength=size)


def _batch(schema: pa.Schema, *columns: np.ndarray | int | bool) -> pa.RecordBatch:
    """A batch of these columns, in which single values are repeated."""
    return pa.record_batch(list(np.broadcast_arrays(*map(np.atleast_1d, columns))), schema=schema)


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each ordered pair of ``columns``: does the first decide the second?

    Only rows in which both have a value count. ``split_values`` are values of
    the determinant with several dependent values, ``exceptions`` the least
    number of rows to remove so that there are none. Each unordered pair is
    counted once and read in both directions.

    A pair is led by its more varied column. Where that has many values, rows are
    dealt out by it, so that its value pairs are complete in one task and need not
    be shuffled. Pairs of less varied columns, and values on very many rows, are
    counted in parts of the table, and the counts are added up.
    """
    coded, held = _coded(df, columns)
    names = coded.columns
    variety = {r["at"]: r["values"] for r in held.groupBy("at").agg(F.count(F.lit(1)).alias("values")).collect()}
    order = sorted(range(len(columns)), key=lambda i: variety.get(i, 0), reverse=True)
    pairs = list(combinations(order, 2))
    # At most one value per FREQUENT_ROWS rows of the columns with many values.
    frequent: dict[int, list[int]] = {i: [] for i in order[:-1] if variety.get(i, 0) > FEW_VALUES}
    for r in held.filter(F.col("at").isin(*frequent) & (F.col("n") > FREQUENT_ROWS) & (F.col("code") != 0)).collect():
        frequent[r["at"]].append(r["code"])
    counts = pa.schema([("pair", pa.int32()), ("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])
    sums = pa.schema([("pair", pa.int32()), ("turned", pa.bool_()), ("settled", pa.bool_()), ("value", pa.int64()),
                      ("rows", pa.int64()), ("most", pa.int64()), ("found", pa.int64())])

    def count_part(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches)
        listed = [pd.factorize(part[name].to_numpy()) for name in names]
        for lead in order:
            rows = np.isin(listed[lead][1], frequent[lead])[listed[lead][0]] if lead in frequent else slice(None)
            ours = [(n, b) for n, (a, b) in enumerate(pairs) if a == lead]
            for n, other in ours if lead not in frequent or rows.any() else []:
                (a, a_values), (b, b_values) = listed[lead], listed[other]
                at, to, together = _together((a[rows], a_values), (b[rows], b_values))
                yield _batch(counts, n, a_values[at], b_values[to], together)

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= PART_ROWS:
                yield from count_part(waiting)
                waiting = []
        if waiting:
            yield from count_part(waiting)

    def sum_up(key: tuple, part: pa.Table) -> pa.Table:
        lead, share = (k.as_py() for k in key)
        listed = [pd.factorize(part[name].to_numpy()) for name in names]
        out = []
        for n, (a, b) in enumerate(pairs):
            if a == lead:
                at, to, together = _together(listed[a], listed[b])
                rows, most, others = _per_value(at, together, len(listed[a][1]))
                out.append(_batch(sums, n, False, True, share, rows.sum(), most.sum(), np.count_nonzero(others > 1)))
                rows, most, others = _per_value(to, together, len(listed[b][1]))
                seen = others > 0
                out.append(_batch(sums, n, True, False, listed[b][1][seen], rows[seen], most[seen], others[seen]))
        return pa.Table.from_batches(out, sums)

    directions = F.array(F.struct(F.lit(False).alias("turned"), F.col("left").alias("value")),
                         F.struct(F.lit(True).alias("turned"), F.col("right").alias("value")))
    values = (spread_out(coded).mapInArrow(count_parts, "pair int, left long, right long, n long")
              .groupBy("pair", "left", "right").agg(F.sum("n").alias("n"))
              .select("pair", F.explode(directions).alias("d"), "n")
              .select("pair", "d.turned", F.lit(False).alias("settled"), "d.value", F.col("n").alias("rows"),
                      F.col("n").alias("most"), F.lit(1).cast("long").alias("found")))
    if frequent:
        shares = held.filter(F.col("at") == 0).agg(F.sum("n")).first()[0] // GROUP_ROWS + 1
        leads = F.array(*[F.when(~F.col(names[i]).isin(0, *often),
                                 F.struct(F.lit(i).alias("lead"), F.pmod(names[i], F.lit(shares)).alias("share")))
                          for i, often in frequent.items()])
        dealt = coded.select(*names, F.explode(leads).alias("to")).filter(F.col("to").isNotNull())
        values = values.union(dealt.select("to.lead", "to.share", *names).groupBy("lead", "share").applyInArrow(
            sum_up, "pair int, turned boolean, settled boolean, value long, rows long, most long, found long"))
    # A settled row already sums up many values, and ``found`` counts the split ones among them.
    rules = (values.groupBy("pair", "turned", "settled", "value")
             .agg(F.sum("rows").alias("rows"), F.max("most").alias("most"), F.sum("found").alias("found"))
             .groupBy("pair", "turned").agg(
                 F.sum("rows").alias("line_count"),
                 F.sum(F.when(F.col("settled"), F.col("found")).otherwise((F.col("found") > 1).cast("long"))).alias("split_values"),
                 F.sum(F.col("rows") - F.col("most")).alias("exceptions")))
    named = df.sparkSession.createDataFrame(
        [(n, turned, columns[pair[turned]], columns[pair[not turned]])
         for n, pair in enumerate(pairs) for turned in (False, True)],
        "pair int, turned boolean, determinant string, dependent string")
    return named.join(rules, ["pair", "turned"], "left").fillna(0).select(
        "determinant", "dependent", "line_count", "split_values", "exceptions",
        (F.col("exceptions") == 0).alias("holds"))


def rows_breaking(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """The rows to remove so that ``determinant`` decides ``dependent``, with the ``expected`` value.

    That is the dependent value on most rows of a determinant value, ties to the
    least. There are as many rows as ``column_dependencies`` counts exceptions.
    """
    known = df.filter(F.col(determinant).isNotNull() & F.col(dependent).isNotNull())
    counts = known.groupBy(determinant, dependent).agg(F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy(F.col(determinant).alias("_value")).agg(
        F.min(F.struct((-F.col("_n")).alias("_most"), F.col(dependent).alias("expected"))).alias("_usual"))
    return (join_groups(known, usual, {determinant: "_value"}, "inner")
            .filter(F.col(dependent) != F.col("_usual.expected"))
            .select(*df.columns, "_usual.expected"))


def _ruled_out(df: DataFrame, varied: dict[str, int], sets: list[tuple[str, ...]], share: int) -> set[tuple[str, ...]]:
    """Sets in which two rows agree, found among about one row in ``share`` for each set's first column.

    These are all rows with some of the column's values. A column with few values
    (``varied`` counts them) gives only a part of the rows with some ten of them.
    """
    columns = list(varied)
    whole_row = F.xxhash64(F.lit(1), *columns)
    picked = []
    for i, column in enumerate(columns):
        values = max(1, min(share, varied[column] // 10))
        picked.append(F.when((F.pmod(F.col("hashes")[i], F.lit(values)) == 0)
                             & (F.pmod("whole_row", F.lit(share // values)) == 0), F.lit(i)))
    led = df.sparkSession.createDataFrame(
        [(columns.index(s[0]), n, [columns.index(c) for c in s]) for n, s in enumerate(sets)], "lead int, set int, at array<int>")
    values = [F.get("hashes", F.col("at")[i]) for i in range(len(sets[0]))]
    repeated = (spread_out(df.select(*columns))
                .select(F.array(*[F.xxhash64(c) for c in columns]).alias("hashes"), whole_row.alias("whole_row"))
                .select("hashes", F.explode(F.array(*picked)).alias("lead")).filter(F.col("lead").isNotNull())
                .join(F.broadcast(led), "lead")
                .groupBy("set", F.xxhash64(*values).alias("a"), values[0].alias("b"))
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("set").distinct())
    return {sets[row["set"]] for row in repeated.collect()}  # at most one row per column set


def _identifies(df: DataFrame, key: tuple[str, ...]) -> bool:
    """Whether no two rows of the whole table agree in ``key``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).isEmpty()


def candidate_keys(df: DataFrame, columns: Sequence[str] | None = None, max_columns: int = 3,
                   with_nulls: bool = False) -> list[tuple[str, ...]]:
    """All minimal sets of up to ``max_columns`` columns that identify a row.

    No two rows agree in a key, and it has no NULL unless ``with_nulls`` lets NULL
    count as a value. Supersets of keys are left out. The search goes from small
    sets to large ones. Most sets are ruled out by a part of the rows, those with
    some of the values of the set's most varied column, so that rows which agree
    are seen together. The parts grow from step to step, so that few sets but the
    keys are left to be checked on all rows.
    """
    columns = list(columns or df.columns)
    found = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
                   *[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    varied = {c: found[f"d{i}"] for i, c in enumerate(columns) if with_nulls or found[f"n{i}"] == found["rows"]}
    by_variety = dict(sorted(varied.items(), key=lambda of: of[1], reverse=True))
    keys: list[tuple[str, ...]] = []
    for size in range(1, max_columns + 1):
        sets = [s for s in combinations(by_variety, size) if not any(set(k) <= set(s) for k in keys)]
        for share in sorted({max(1, found["rows"] // n) for n in TRIED_ROWS}, reverse=True):
            if sets:
                out = _ruled_out(df, by_variety, sets, share)
                sets = [s for s in sets if s not in out]
        keys += [s for s in sets if _identifies(df, s)]
    return [tuple(c for c in columns if c in key) for key in keys]
