"""Applying staged order batches as their rows arrive on two streams.

Staged orders and staged lines arrive as separate file streams. Each
micro-batch lands its rows (committed once per batch id, so a replayed batch
is not landed twice). When the input ends, the complete batches are decided in
ascending order, with the same all-or-nothing rules and the same committed
store as the batch job. The rows don't show whether a batch is complete, so the
caller says up to which batch all rows have arrived; later batches wait for
another run. Rows that arrive for a batch already decided change nothing and
are kept in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans.changes import DECISION_COLUMNS, ShopState, apply_order_batches, read_decisions
from mercato.session import new_run_dir
from mercato.sources.commits import latest_commit
from mercato.sources.tables import SCHEMAS, read_table, stream_table
from mercato.streaming.publish import BatchPublisher, read_parts

_ORDER = T.StructType(SCHEMAS["batch_orders"].fields)
_ITEM = T.StructType(SCHEMAS["batch_items"].fields)
_LANDED = T.StructType([T.StructField("kind", T.StringType()), T.StructField("order", _ORDER),
                        T.StructField("item", _ITEM)])


def tagged_union(orders_stream: DataFrame, items_stream: DataFrame) -> DataFrame:
    """Both streams as one, each row tagged with its kind, for a single query."""
    orders = orders_stream.select(F.lit("order").alias("kind"),
                                  F.struct(*orders_stream.columns).alias("order"),
                                  F.lit(None).cast(_ITEM).alias("item"))
    items = items_stream.select(F.lit("item").alias("kind"),
                                F.lit(None).cast(_ORDER).alias("order"),
                                F.struct(*items_stream.columns).alias("item"))
    return orders.unionByName(items)


class OrderBatchApplier:
    """``foreachBatch`` sink that lands staged rows, and decides complete batches when asked."""

    def __init__(self, run_dir: str, base: ShopState, customers: DataFrame):
        self.landing = f"{run_dir}/landing"
        self.store = f"{run_dir}/store"
        self.late = f"{run_dir}/late"
        self.base, self.customers = base, customers

    def landed(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Landed rows of batches not decided yet.

        The filter on the last decided batch reaches the Parquet reader, so
        files holding only decided batches are skipped by their statistics.
        """
        rows = read_parts(spark, self.landing, _LANDED)
        orders = rows.filter(F.col("kind") == "order").select("order.*")
        items = rows.filter(F.col("kind") == "item").select("item.*")
        decided = latest_commit(spark, self.store)
        if decided:
            last = decided.info["last_batch"]
            orders = orders.filter(F.col("batch_no") > last)
            items = items.filter(F.col("batch_no") > last)
        return orders, items

    def decide(self, spark: SparkSession, upto_batch: int | None) -> DataFrame:
        orders, items = self.landed(spark)
        return apply_order_batches(spark, orders, items, self.base, self.customers, self.store,
                                   upto_batch=upto_batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decided = latest_commit(batch.sparkSession, self.store)
        last = F.lit(decided.info["last_batch"] if decided else None).cast("long")
        is_late = F.coalesce(F.coalesce("order.batch_no", "item.batch_no") <= last, F.lit(False))
        BatchPublisher(self.late, lambda rows: rows.filter(is_late))(batch, batch_id)
        BatchPublisher(self.landing, lambda rows: rows.filter(~is_late))(batch, batch_id)


def late_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rows that arrived for a batch after it was decided: kind (order or item), order, item."""
    return read_parts(spark, f"{run_dir}/late", _LANDED)


def keep_order_batches(spark: SparkSession, orders_stream: DataFrame, items_stream: DataFrame,
                       base: ShopState, customers: DataFrame, run_dir: str,
                       complete_through: int | None = None) -> DataFrame:
    """Run the streams to their end, then decide the batches up to ``complete_through``.

    That is the last batch of which all rows have arrived; by default all
    batches are complete. Returns the decisions of this and earlier runs.
    """
    applier = OrderBatchApplier(run_dir, base, customers)
    query = (tagged_union(orders_stream, items_stream).writeStream.foreachBatch(applier)
             .option("checkpointLocation", f"{run_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    applier.decide(spark, complete_through)
    return read_decisions(spark, applier.store, DECISION_COLUMNS)


def stream_apply_order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the staged orders and lines and apply each batch as it completes."""
    t = {n: read_table(spark, tables_dir, n) for n in (
        "shop_orders", "shop_order_items", "shop_products", "shop_customers")}
    base = ShopState(t["shop_orders"], t["shop_order_items"], t["shop_products"])
    return keep_order_batches(spark, stream_table(spark, tables_dir, "batch_orders"),
                              stream_table(spark, tables_dir, "batch_items"), base,
                              t["shop_customers"], new_run_dir(spark, "stream_apply_order_batches"))
