"""Merge customer accounts that share an email address.

Emails count as shared when they differ only in case and outer white space.
The account with the lowest id stays, takes over the orders of the others, and
has its gaps filled from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import folded_form
from mercato.operators.constraints import join_groups
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table


def _with_email_key(customers: DataFrame) -> DataFrame:
    key = folded_form("email")
    return customers.withColumn("_email_key", F.when(key != "", key))


def accounts_to_merge(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``(merged_id, kept_id, orders_moved)`` for every account that is merged into another."""
    keyed = _with_email_key(customers).filter(F.col("_email_key").isNotNull()).select(
        "customer_id", "_email_key")
    shared = (keyed.groupBy(F.col("_email_key").alias("_shared_key"))
              .agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_accounts"))
              .filter(F.col("_accounts") > 1))
    merged = (join_groups(keyed, shared, {"_email_key": "_shared_key"}, "inner")
              .filter(F.col("customer_id") != F.col("kept_id"))
              .select(F.col("customer_id").alias("merged_id"), "kept_id"))
    placed = orders.groupBy(F.col("customer_id").alias("merged_id")).agg(
        F.count(F.lit(1)).alias("orders_moved"))
    return merged.join(placed, "merged_id", "left").fillna(0, ["orders_moved"])


def merged_customers(customers: DataFrame) -> DataFrame:
    """The customers that stay, each NULL filled from the lowest merged id that has a value."""
    keyed = _with_email_key(customers)
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("customer_id").alias("_id"), F.col(c).alias("_value"))))
             ["_value"].alias(c) for c in customers.columns]
    together = keyed.filter(F.col("_email_key").isNotNull()).groupBy("_email_key").agg(*first)
    return (keyed.filter(F.col("_email_key").isNull()).drop("_email_key")
            .unionByName(together.drop("_email_key")))


def moved_orders(orders: DataFrame, merges: DataFrame) -> DataFrame:
    """All orders, those of merged accounts under the account that stays."""
    joined = orders.join(merges.select("merged_id", "kept_id"),
                         F.col("customer_id") == F.col("merged_id"), "left")
    return joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*orders.columns)


def merge_accounts(customers: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged ``shop_customers`` and ``shop_orders`` below ``out_dir``.

    Returns for every account the one that stays for it and the number of its
    orders that move there.
    """
    merges = materialize(accounts_to_merge(customers, orders), "merges")
    merged_customers(customers).write.parquet(f"{out_dir}/shop_customers")
    moved_orders(orders, merges).write.parquet(f"{out_dir}/shop_orders")
    return (customers.select("customer_id")
            .join(merges, F.col("customer_id") == F.col("merged_id"), "left")
            .select("customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"),
                    F.coalesce("orders_moved", F.lit(0)).cast("long").alias("orders_moved")))


def merge_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all accounts with a shared email and move their orders."""
    return merge_accounts(read_table(spark, tables_dir, "shop_customers"),
                          read_table(spark, tables_dir, "shop_orders"),
                          new_run_dir(spark, "merge_duplicate_customers"))
