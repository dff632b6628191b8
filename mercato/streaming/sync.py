"""Keeping a copy of a table current from its changed rows.

Each run takes the rows whose change time is later than the high-water mark
of the last run, keeps the newest version of each key among them, and upserts
them into the copy. The copy is split into parts by month of a date column;
a run rewrites only the parts its changed rows touch (the new part of each
changed row and the part its key lived in before) and keeps the folders of
all other parts, so the work of a run follows the size of the change, not of
the table. The new parts are written to a fresh folder and only then is the
commit marker written, naming the folder of every part and the new mark. A
run stopped before the commit leaves the old copy and mark in place (its
half-written folder is never read), and the next run takes the same rows
again, so nothing is lost or duplicated.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import materialize, new_run_dir
from mercato.sources.commits import commit, latest_commit, new_version_dir
from mercato.sources.tables import read_table

_PART = "_part"
# Part name of rows whose date is NULL.
NO_DATE_PART = "none"


def month_part(date_col: str) -> Column:
    """The part a row belongs to: the month of ``date_col`` as ``yyyy-MM``."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit(NO_DATE_PART))


def newest_per_key(rows: DataFrame, key: str, changed_at: str) -> DataFrame:
    """The row with the latest ``changed_at`` per key (combined before the shuffle)."""
    others = [c for c in rows.columns if c not in (key, changed_at)]
    newest = rows.groupBy(key).agg(F.max(F.struct(changed_at, *others)).alias("_n"))
    return newest.select(key, *[F.col(f"_n.{c}").alias(c) for c in [changed_at, *others]]
                         ).select(*rows.columns)


def _read_parts(spark: SparkSession, parts: dict[str, str], schema, date_col: str
                ) -> DataFrame:
    """The given parts in one scan, each row tagged with its part name.

    Every stored row lives in the part of its own date, so the name is
    recomputed from the row rather than carried per folder.
    """
    if not parts:
        return spark.createDataFrame([], schema).withColumn(_PART, F.lit(None).cast("string"))
    rows = spark.read.schema(schema).parquet(*[parts[p] for p in sorted(parts)])
    return rows.withColumn(_PART, month_part(date_col))


def read_copy(spark: SparkSession, store: str, schema) -> DataFrame:
    """The copy as of the newest commit."""
    latest = latest_commit(spark, store)
    parts = latest.info["parts"] if latest else {}
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[parts[p] for p in sorted(parts)])


def replace_rows(spark: SparkSession, store: str, rows: DataFrame, keys: DataFrame, key: str, date_col: str,
                 info: dict) -> None:
    """Commit a copy in which ``rows`` stand for all rows of ``keys``, rewriting only the parts touched.

    ``keys`` has the distinct ``_changed_key`` values, of which some may have no row left.
    """
    latest = latest_commit(spark, store)
    version, parts = (latest.version, dict(latest.info["parts"])) if latest else (0, {})
    rows, same = rows.withColumn(_PART, month_part(date_col)), F.col(key).eqNullSafe(F.col("_changed_key"))
    # Parts to rewrite: where the changed rows go, and where their keys were.
    # Only keys and part names are read from the existing copy for this.
    old_homes = (_read_parts(spark, parts, rows.drop(_PART).schema, date_col).select(key, _PART)
                 .join(keys, same, "left_semi").select(_PART))
    touched = {r[0] for r in rows.select(_PART).unionByName(old_homes).distinct().collect()}

    kept = _read_parts(spark, {p: parts[p] for p in touched if p in parts}, rows.drop(_PART).schema, date_col)
    merged = kept.join(keys, same, "left_anti").unionByName(rows)
    new_dir = new_version_dir(store, version + 1)
    merged.write.partitionBy(_PART).parquet(new_dir)
    # The month folders written, from the file listing (a month whose rows all
    # moved away has none).
    written = {re.search(rf"/{_PART}=([^/]+)/", f).group(1)
               for f in spark.read.schema(merged.schema).parquet(new_dir).inputFiles() if f"/{_PART}=" in f}
    for p in touched:
        parts.pop(p, None)
    parts.update({p: f"{new_dir}/{_PART}={p}" for p in written})
    commit(spark, store, version + 1, new_dir, {**(latest.info if latest else {}), **info, "parts": parts})


def sync_once(spark: SparkSession, source: DataFrame, store: str, key: str = "order_id",
              changed_at: str = "updated_at", date_col: str = "order_date") -> DataFrame:
    """One incremental run; returns the copy as of the newest commit."""
    schema = source.schema
    latest = latest_commit(spark, store)
    if latest:
        mark = F.timestamp_micros(F.lit(latest.info["high_water_micros"]))
        changed = source.filter(F.col(changed_at) > mark)
    else:
        changed = source
    changed = materialize(newest_per_key(changed, key, changed_at)
                          .withColumn(_PART, month_part(date_col)), "changed")
    high = changed.agg(F.unix_micros(F.max(changed_at))).first()[0]
    if high is None:
        return read_copy(spark, store, schema)

    keys = changed.select(F.col(key).alias("_changed_key"))
    replace_rows(spark, store, changed.drop(_PART), keys, key, date_col, {"high_water_micros": int(high)})
    return read_copy(spark, store, schema)


def orders_incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync a fresh copy of the orders until it is current, and return it."""
    store = new_run_dir(spark, "orders_incremental_sync")
    orders = read_table(spark, tables_dir, "shop_orders")
    return sync_once(spark, orders, store)
