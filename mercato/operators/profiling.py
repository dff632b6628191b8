"""Table profiling: shape, column info, missing values, summaries, duplicates.

Every profile is one aggregation pass over the table however many columns it
has (the per-column results are unpivoted from a single row), so the number
of Spark jobs does not grow with the width of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.missing import is_missing
from mercato.operators.ordering import exact_quantiles, rank_small, top_k, with_global_index


def _unpivot_row(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one aggregated row into one row per struct in ``entries``."""
    return agg_row.select(F.inline(F.array(*entries)))


def table_shape(df: DataFrame) -> DataFrame:
    """``n_rows`` (every row) and ``n_columns`` (columns as stored)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, SQL type name and non-missing count of every column.

    A value is missing when NULL, or NaN in a floating-point column; empty
    strings count as present.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}")
                      for i, f in enumerate(fields)])
    return _unpivot_row(counts, [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("long").alias("non_missing"))
        for i, f in enumerate(fields)])


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, ordinal_position, missing_count, total_rows)`` per column."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                      for i, f in enumerate(fields)])
    return _unpivot_row(counts, [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
                 F.col(f"m{i}").cast("long").alias("missing_count"),
                 F.col("_total").alias("total_rows"))
        for i, f in enumerate(fields)])


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values, most missing first.

    ``missing_pct`` is ``100 * missing / rows`` rounded half to even to two
    places; ``rank`` orders by percentage, then count (both descending), then
    name. The result has at most one row per column.
    """
    counts = missing_counts(df).filter(F.col("missing_count") > 0)
    pct = F.bround(F.lit(100.0) * F.col("missing_count") / F.col("total_rows"), 2)
    report = counts.select("column_name", "missing_count", pct.alias("missing_pct"))
    return rank_small(report, [F.col("missing_pct").desc(), F.col("missing_count").desc(),
                               F.col("column_name").asc()])


def total_missing(df: DataFrame) -> DataFrame:
    """Number of missing cells in the whole table."""
    fields = df.schema.fields
    cells = [F.count_if(is_missing(f.name, f.dataType)) for f in fields]
    total = sum(cells[1:], cells[0]) if cells else F.lit(0)
    return df.agg(total.cast("long").alias("total_missing"))


def describe_numeric(df: DataFrame, cols: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max.

    NULL and NaN are skipped. Moments come from one aggregation pass; the
    quartiles from a distributed sort (``exact_quantiles``). A column without
    values gets NULL statistics and ``n_values`` 0.
    """
    clean = df.select([F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                       for c in cols])
    moments = clean.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(c).alias(f"n{i}"), F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"s{i}"),
        F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"))])
    long = _unpivot_row(moments, [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
                 F.col(f"n{i}").alias("n_values"), F.col(f"a{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)])
    names = [f"p{int(round(p * 100))}" for p in probs]
    quant = exact_quantiles(clean, cols, probs).groupBy("column_name").agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
        for p, name in zip(probs, names)])
    return (long.join(quant, "column_name", "left")
            .select("column_name", "n_values", "mean", "std", "min", *names, "max"))


def duplicate_counts(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Exact and key duplicates, as a deduplication would remove them.

    Rows compare on every column except ``order_col``, NULLs equal.
    ``exact_duplicates`` are rows equal to an earlier row; ``key_duplicates``
    rows whose ``key`` occurs earlier (NULL is one value), exact ones included;
    ``rows_after`` is the number of distinct keys. Distinct counts are taken on
    structs, which are never NULL, so NULL fields still count.
    """
    content = [c for c in df.columns if c != order_col]
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"),
                    F.count_distinct(F.struct(*content)).alias("_distinct_rows"),
                    F.count_distinct(F.struct(key)).alias("rows_after"))
    return counts.select(
        "rows_before",
        (F.col("rows_before") - F.col("_distinct_rows")).alias("exact_duplicates"),
        (F.col("rows_before") - F.col("rows_after")).alias("key_duplicates"),
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"))


def value_counts(df: DataFrame, col: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value, ranked from 1."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias(count_col))
    return top_k(counts, k, [F.col(count_col).desc(), F.col(col).asc()])


def first_appearance_ordinals(df: DataFrame, col: str, order_col: str,
                              ordinal_col: str = "ordinal") -> DataFrame:
    """Number the distinct values of ``col`` 1, 2, 3 ... by first appearance.

    NULL is one value. The first position of each value comes from a partial
    aggregation; the numbering from a distributed index, so a column with many
    distinct values is not gathered into one task.
    """
    firsts = df.groupBy(col).agg(F.min(order_col).alias("_first"))
    indexed = with_global_index(firsts, ["_first"], "_idx")
    return indexed.select((F.col("_idx") + 1).cast("int").alias(ordinal_col), col)


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Estimated distinct non-NULL values of ``col`` from an HLL sketch.

    With ``2**lg_config_k`` buckets the relative standard error is about
    ``1.04 / sqrt(2**lg_config_k)`` (0.8% at 14), and small counts are exact.
    The sketch is a compact binary buffer merged across partitions, so memory
    stays fixed however many rows there are, and sketches of parts (per day,
    per file) can be stored and unioned later.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def distinct_counts(df: DataFrame, cols: Sequence[str], approx: bool = False,
                    lg_config_k: int = 14, prefix: str = "distinct_") -> DataFrame:
    """Row count beside exact or estimated distinct non-NULL counts per column.

    An exact count shuffles every distinct value; the estimate (``approx``)
    shuffles one small sketch per partition.
    """
    if approx:
        aggs = [approx_distinct(c, lg_config_k).alias(f"{prefix}{c}") for c in cols]
    else:
        aggs = [F.count_distinct(c).alias(f"{prefix}{c}") for c in cols]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)


def most_common(df: DataFrame, col: str, preferred: str | None = None) -> Column:
    """Scalar: ``preferred`` if ``col`` holds it, else the non-NULL value of the most rows, ties by value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col(col).eqNullSafe(preferred).desc(), F.col("_n").desc(), F.col(col).asc()).limit(1).select(col).scalar()
