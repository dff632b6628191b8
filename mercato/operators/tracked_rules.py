"""Declared constraints kept checked from changes alone.

A full audit reads every row. This keeps, for each constraint, how many rows
hold each value and how many rows of the referenced table have it. A change adds
its rows to these counts and takes away those it removed, so what it breaks or
mends follows from the counts of the values it touches; unchanged rows are never
read again.

The counts are written in parts by a hash of the value, one version per change.
After ``FOLD_AFTER`` changes the versions are summed into one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.constraints import Rule
from mercato.sources.commits import Commit, commit, commits, new_version_dir

VALUE = ["table_name", "rule", "kind", "value"]
COUNTS = "table_name string, rule string, kind string, value string, held long, present long, slot int"
SLOTS, FOLD_AFTER = 64, 50


def _entry(rule: Rule, value: str, applies: Column, held: int = 1, present: int = 0) -> Column:
    return F.when(applies, F.struct(
        F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"),
        F.col(value).cast("string").alias("value"), F.lit(held).alias("held"), F.lit(present).alias("present")))


def _entries(table: str, rules: Sequence[Rule]) -> list[Column]:
    """What one row of ``table`` adds to the counts of each rule, NULL where nothing."""
    found = []
    for rule in rules:
        if rule.table == table:
            # Rules about a single row count only the rows that break them, by their key.
            value, applies = {
                "primary_key": lambda: (rule.key, F.lit(True)),
                "unique": lambda: (rule.column, F.col(rule.column).isNotNull()),
                "foreign_key": lambda: (rule.column, F.col(rule.column).isNotNull()),
                "not_null": lambda: (rule.key, F.col(rule.column).isNull()),
                "length": lambda: (rule.key, F.length(rule.column) > rule.limit),
                "check": lambda: (rule.key, ~rule.predicate),
            }[rule.kind]()
            found.append(_entry(rule, value, applies))
        if rule.parent == table:
            found.append(_entry(rule, rule.parent_key, F.col(rule.parent_key).isNotNull(), held=0, present=1))
    return found


def _count(tables: dict[str, DataFrame], rules: Sequence[Rule], sign: int) -> list[DataFrame]:
    return [df.select(F.explode(F.array_compact(F.array(*_entries(name, rules)))).alias("e")).select("e.*")
            .groupBy(*VALUE).agg((sign * F.sum("held")).alias("held"), (sign * F.sum("present")).alias("present"))
            for name, df in tables.items() if _entries(name, rules)]


def _write_counts(counts: DataFrame, path: str) -> None:
    """Sum ``counts`` per value and write them in one folder per slot."""
    (counts.groupBy(*VALUE).agg(F.sum("held").alias("held"), F.sum("present").alias("present"))
     .where("held <> 0 OR present <> 0").withColumn("slot", F.pmod(F.xxhash64("rule", "value"), F.lit(SLOTS)).cast("int"))
     .write.mode("errorifexists").partitionBy("slot").parquet(f"{path}/counts"))


def _read_counts(spark: SparkSession, versions: Sequence[Commit]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], COUNTS)
    return reduce(DataFrame.unionAll, [spark.read.schema(COUNTS).parquet(f"{v.path}/counts") for v in versions])


def _current(spark: SparkSession, store: str) -> list[Commit]:
    """The versions that make up the counts: the newest folded one and those after it."""
    found = commits(spark, store)
    return found[max((i for i, v in enumerate(found) if v.info["folded"]), default=0):]


def _breaking(held: Column, present: Column) -> Column:
    """How many of the rows that hold a value break the rule."""
    kind, several = F.col("kind"), held > 1
    broken = (F.when(kind == "primary_key", several | F.col("value").isNull()).when(kind == "unique", several)
              .when(kind == "foreign_key", present == 0).otherwise(True))
    return F.when(broken, held).otherwise(0)


def apply_change(spark: SparkSession, store: str, rules: Sequence[Rule], added: dict[str, DataFrame],
                 removed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Count a change into ``store`` and return what it breaks or mends.

    ``added`` and ``removed`` map table names to rows; an updated row is removed
    as it was and added as it is. The first change of a store holds whole tables.
    Returns table_name, rule, kind, value, and how many rows broke the rule with
    that value before (rows_before) and after (rows_after), where these differ.
    ``value`` is the key or reference that rows share, or the key of a row that
    breaks a rule on its own. A change is counted once its version is committed;
    one that was stopped before leaves the counts as they were.
    """
    before = _current(spark, store)
    if len(before) > FOLD_AFTER:
        before = [_fold(spark, store, before)]
    version = before[-1].version + 1 if before else 0
    path = new_version_dir(store, version)
    _write_counts(reduce(DataFrame.unionByName, _count(added, rules, 1) + _count(removed or {}, rules, -1)), path)
    commit(spark, store, version, path, {"folded": False})

    change = spark.read.schema(COUNTS).parquet(f"{path}/counts")
    slots = [r["slot"] for r in change.select("slot").distinct().collect()]
    stored, touched = _read_counts(spark, before).where(F.col("slot").isin(slots)).alias("s"), change.alias("t")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in VALUE]
    stored = stored.join(touched, reduce(Column.__and__, same), "left_semi")
    sums = (stored.withColumn("old", F.lit(1)).unionByName(change.withColumn("old", F.lit(0))).groupBy(*VALUE)
            .agg(*[F.sum(F.col(c) * F.col("old")).alias(f"{c}_before") for c in ("held", "present")],
                 F.sum("held").alias("held"), F.sum("present").alias("present")))
    return (sums.select(*VALUE, _breaking(F.col("held_before"), F.col("present_before")).alias("rows_before"),
                        _breaking(F.col("held"), F.col("present")).alias("rows_after"))
            .where("rows_before <> rows_after"))


def _fold(spark: SparkSession, store: str, versions: Sequence[Commit]) -> Commit:
    version = versions[-1].version + 1
    path = new_version_dir(store, version)
    _write_counts(_read_counts(spark, versions), path)
    commit(spark, store, version, path, {"folded": True})
    return Commit(version, path, {"folded": True})


def broken_values(spark: SparkSession, store: str) -> DataFrame:
    """All values that break a rule now, with the number of rows that do, from the counts alone."""
    sums = _read_counts(spark, _current(spark, store)).groupBy(*VALUE).agg(
        F.sum("held").alias("held"), F.sum("present").alias("present"))
    return sums.select(*VALUE, _breaking(F.col("held"), F.col("present")).alias("rows")).where("rows > 0")
