"""Streaming jobs: results kept current while rows arrive.

Each job is a Structured Streaming query over a file stream. Progress lives in
the query's checkpoint folder and results in a store of committed versions
(see ``publish``), so a restart resumes after the last completed batch and
neither loses nor double-counts rows. Nothing is dropped for lateness: the
aggregations keep one state row per month, date or product, which is bounded
by the calendar or the product count, so no watermark is needed to bound it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.sources.tables import SCHEMAS, stream_table
from mercato.streaming.publish import BatchPublisher, read_parts, read_snapshot

MONTHLY_SALES_COLUMNS = ("order_year int, order_month int, order_count bigint, "
                         "total_sales double")
DAILY_INTAKE_COLUMNS = "order_date date, order_rows bigint, total_amount decimal(20,2)"


def run_to_end(stream_result: DataFrame, store: str, checkpoint: str, output_mode: str,
               transform=None) -> None:
    """Process every row available now, publishing after each batch, then stop."""
    query = (stream_result.writeStream.outputMode(output_mode)
             .foreachBatch(BatchPublisher(store, transform))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- monthly sales

def monthly_sales(lines: DataFrame) -> DataFrame:
    """Line count and sales per calendar month of ``order_date`` (NULL date one row)."""
    return lines.groupBy(F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sales").alias("total_sales"))


def keep_monthly_sales(lines_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the monthly figures current; each batch publishes the full table."""
    run_to_end(monthly_sales(lines_stream), store, checkpoint, "complete")


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sales lines and keep the monthly figures published."""
    run = new_run_dir(spark, "stream_monthly_sales")
    keep_monthly_sales(stream_table(spark, tables_dir, "retail_lines"), f"{run}/result",
                       f"{run}/checkpoint")
    return read_snapshot(spark, f"{run}/result", MONTHLY_SALES_COLUMNS)


# ---------------------------------------------------------------- daily order intake

def daily_intake(staged_orders: DataFrame) -> DataFrame:
    """Staged order rows and exact value per order date (NULL date one row)."""
    return staged_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))


def keep_daily_intake(orders_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the per-date intake current; each batch publishes the full table."""
    run_to_end(daily_intake(orders_stream), store, checkpoint, "complete")


def stream_daily_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the staged orders and keep per-date counts and values published."""
    run = new_run_dir(spark, "stream_daily_order_intake")
    keep_daily_intake(stream_table(spark, tables_dir, "batch_orders"), f"{run}/result",
                      f"{run}/checkpoint")
    return read_snapshot(spark, f"{run}/result", DAILY_INTAKE_COLUMNS)


# ---------------------------------------------------------------- first-seen listings

LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]
_REST = [c for c in LISTING_COLUMNS if c not in ("row_pos", "product_id")]


def first_records(listings: DataFrame) -> DataFrame:
    """Per product id (NULL one value), the record with the lowest ``row_pos``.

    As a streaming aggregation the state holds each product's first record;
    a later repeat leaves it unchanged.
    """
    first = F.min(F.struct("row_pos", *_REST)).alias("_first")
    return listings.groupBy("product_id").agg(first).select(
        F.col("_first.row_pos").alias("row_pos"), "product_id",
        *[F.col(f"_first.{c}").alias(c) for c in _REST])


def keep_first_seen(listings_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Each batch publishes the products it touched, with their first record."""
    run_to_end(first_records(listings_stream), store, checkpoint, "update")


def read_first_seen(spark: SparkSession, store: str) -> DataFrame:
    """The one-record-per-product table from the published parts."""
    return first_records(read_parts(spark, store, SCHEMAS["listings"])).select(*LISTING_COLUMNS)


def stream_listings_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and keep each product's first record published."""
    run = new_run_dir(spark, "stream_listings_first_seen")
    keep_first_seen(stream_table(spark, tables_dir, "listings"), f"{run}/result",
                    f"{run}/checkpoint")
    return read_first_seen(spark, f"{run}/result")
