"""Monthly sales from lines that are corrected or withdrawn after they arrived.

Every line arrives in numbered versions, of which the highest counts, whatever
the order of arrival. A ledger keeps the version counted last for each line. A
new version takes the old one out of its month and puts itself into its own, so
an increment costs what has changed, not what has been sold. Ledger and months
are committed together with the number of the increment: a restart neither loses
nor double-counts a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import materialize
from mercato.sources.commits import Commit, commit, commits, latest_commit, new_version_dir

LINE_VERSIONS = "row_id bigint, version int, order_date date, sales double, withdrawn boolean"
LEDGER = "row_id bigint, version int, month int, amount decimal(28,9), withdrawn boolean"
MONTHS = "month int, line_count bigint, priced bigint, amount decimal(38,9)"
FOLD_AFTER = 20


def _newest(versions: DataFrame) -> DataFrame:
    """The highest version of each line."""
    rest = [c for c in versions.columns if c != "row_id"]
    return versions.groupBy("row_id").agg(F.max(F.struct(*rest)).alias("n")).select("row_id", "n.*")


def _ledger(spark: SparkSession, done: list[Commit]) -> DataFrame:
    """All entries since the ledger was last written whole."""
    start = max((i for i, c in enumerate(done) if c.info["full"]), default=0)
    paths = [f"{c.path}/ledger" for c in done[start:]]
    return spark.read.schema(LEDGER).parquet(*paths) if paths else spark.createDataFrame([], LEDGER)


def _counted(entries: DataFrame, sign: int) -> DataFrame:
    """What entries add to their months, or take away."""
    return entries.filter(~F.col("withdrawn")).select(
        "month", F.lit(sign).alias("line_count"), F.when(F.col("amount").isNotNull(), sign).otherwise(0).alias("priced"),
        (F.col("amount") * sign).alias("amount"))


def apply_versions(versions: DataFrame, store: str, increment: int) -> None:
    """Count one increment of line versions and commit the months; an increment counted before changes nothing.

    Amounts are summed as decimals with nine places, so that a line taken out
    leaves no trace; NaN counts as NULL.
    """
    spark = versions.sparkSession
    done = commits(spark, store)
    if done and done[-1].info["increment"] >= increment:
        return
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    arrived = materialize(_newest(versions.select(
        "row_id", "version", month.alias("month"), F.col("sales").try_cast("decimal(28,9)").alias("amount"),
        F.coalesce("withdrawn", F.lit(False)).alias("withdrawn"))), "arrived")
    low, high = arrived.agg(F.min("row_id"), F.max("row_id")).first()
    ledger = _ledger(spark, done)
    before = _newest(ledger.filter(F.col("row_id").between(low, high))
                     .join(arrived.select("row_id"), "row_id", "left_semi"))
    pairs = arrived.alias("new").join(before.alias("old"), "row_id", "left").filter(
        F.col("old.version").isNull() | (F.col("new.version") > F.col("old.version")))
    pairs = materialize(pairs.select("row_id", F.struct("new.*").alias("new"),
                                     F.when(F.col("old.version").isNotNull(), F.struct("old.*")).alias("old")), "pairs")
    new = pairs.select("new.*")
    months = (spark.read.schema(MONTHS).parquet(f"{done[-1].path}/months") if done
              else spark.createDataFrame([], MONTHS))
    months = (months.unionByName(_counted(new, 1)).unionByName(_counted(pairs.filter("old IS NOT NULL").select("old.*"), -1))
              .groupBy("month").agg(F.sum("line_count").alias("line_count"), F.sum("priced").alias("priced"),
                                    F.sum("amount").cast("decimal(38,9)").alias("amount"))
              .filter(F.col("line_count") > 0))
    fold = len(done) % FOLD_AFTER == FOLD_AFTER - 1
    path = new_version_dir(store, increment)
    entries = _newest(ledger.unionByName(new)) if fold else new
    entries.sortWithinPartitions("row_id").write.parquet(f"{path}/ledger")  # lets later reads skip row groups
    months.write.parquet(f"{path}/months")
    commit(spark, store, increment, path, {"increment": increment, "full": fold or not done})


def keep_corrected_sales(versions: DataFrame, store: str, checkpoint: str) -> None:
    """Count all line versions that a stream has now, publishing the months after each increment."""
    (versions.writeStream.foreachBatch(lambda batch, number: apply_versions(batch, store, number + 1))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def corrected_monthly_sales(spark: SparkSession, store: str) -> DataFrame:
    """Lines and sales per month as of the last increment; lines without a date form one row."""
    latest = latest_commit(spark, store)
    months = (spark.read.schema(MONTHS).parquet(f"{latest.path}/months") if latest
              else spark.createDataFrame([], MONTHS))
    return months.select(
        F.floor(F.col("month") / 12).cast("int").alias("order_year"), (F.col("month") % 12 + 1).alias("order_month"),
        "line_count", F.when(F.col("priced") > 0, F.col("amount").cast("double")).alias("total_sales"))
