"""Split the flat sales lines into customers, products, orders and lines.

Every sales line repeats what is known about its customer, product and order.
Here each of them gets one row. A column takes the first value that any of its
lines has, so a gap in one line is filled from another, and lines that
contradict each other are listed with the values found.

The other way round, the shop's tables are joined into flat lines of the same
form, so that every sales report also runs on the shop's data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.constraints import join_groups
from mercato.plans.shop import cents, line_amount
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table, read_tables

ENTITIES = {
    "customers": ("customer_id", ["customer_name", "segment"]),
    "products": ("product_id", ["category", "sub_category", "product_name"]),
    "orders": ("order_id", ["order_date", "ship_date", "ship_mode", "customer_id", "city", "state",
                            "postal_code", "region"]),
}
LINE_COLUMNS = ["row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit"]


def first_known(lines: DataFrame, key: str, cols: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """One row per non-NULL ``key``: the first non-NULL value of each column by ``order_col``.

    Adds ``line_count`` and ``disputed``, the columns with several distinct
    values. All of it is combined inside each partition before the shuffle.
    """
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct(order_col, c)))[c].alias(c) for c in cols]
    disputed = F.array_compact(F.array(*[F.when(F.min(c) < F.max(c), F.lit(c)) for c in cols]))
    return (lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(*first, F.count(F.lit(1)).alias("line_count"), disputed.alias("disputed")))


def disputed_values(lines: DataFrame, entities: DataFrame, table: str, key: str,
                    cols: Sequence[str]) -> DataFrame:
    """Each value that the lines of a key give for a disputed column, with its number of lines."""
    disputes = entities.select(F.col(key).alias("row_key"), F.explode("disputed").alias("column_name"))
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c).cast("string")) for c in cols])
    found = lines.join(disputes, F.col(key) == F.col("row_key")).select(
        F.lit(table).alias("table_name"), "row_key", "column_name", value.alias("value"))
    return (found.filter(F.col("value").isNotNull())
            .groupBy("table_name", "row_key", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("line_count")))


def split_sales(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``customers``, ``products``, ``orders``, ``lines`` and ``disputed_values`` below ``out_dir``.

    Lines are kept as they are, repeats and missing keys included. Returns the
    orders with ``line_count`` and ``conflicts``, the number of disputed columns.
    """
    found = {}
    for table, (key, cols) in ENTITIES.items():
        found[table] = materialize(first_known(lines, key, cols), table)
        found[table].select(key, *cols).write.parquet(f"{out_dir}/{table}")
    lines.select(*LINE_COLUMNS).write.parquet(f"{out_dir}/lines")
    reduce(DataFrame.unionByName, [disputed_values(lines, found[table], table, key, cols)
                                   for table, (key, cols) in ENTITIES.items()]
           ).write.parquet(f"{out_dir}/disputed_values")
    key, cols = ENTITIES["orders"]
    return found["orders"].select(key, *cols, "line_count", F.size("disputed").alias("conflicts"))


def sales_to_order_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split all sales lines into order tables and return the orders."""
    return split_sales(read_table(spark, tables_dir, "retail_lines"),
                       new_run_dir(spark, "sales_to_order_tables"))


def _one_per_key(df: DataFrame, key: str, **cols: Column) -> DataFrame:
    """The given columns once per non-NULL ``key``; where a key repeats, each has its least value."""
    named = df.select(F.col(key).alias(f"_{key}"), *[value.alias(name) for name, value in cols.items()])
    return (named.filter(F.col(f"_{key}").isNotNull()).groupBy(f"_{key}")
            .agg(*[F.min(name).alias(name) for name in cols], F.lit(True).alias(f"_has_{key}")))


def flat_sales(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One sales line per order line, with ``missing``: which of its order, customer and product aren't there."""
    name = F.when(F.coalesce("first_name", "last_name").isNotNull(), F.concat_ws(" ", "first_name", "last_name"))
    order = _one_per_key(orders, "order_id", order_date=F.col("order_date"), customer_id=F.col("customer_id"))
    customer = _one_per_key(customers, "customer_id", customer_name=name, city=F.col("city"), state=F.col("state"))
    product = _one_per_key(products, "product_id", category=F.col("category"), product_name=F.col("product_name"))
    joined = items
    for table, key in ((order, "order_id"), (customer, "customer_id"), (product, "product_id")):
        joined = join_groups(joined, table, {key: f"_{key}"})
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"_has_{kind}_id").isNull(), F.lit(kind)) for kind in ("order", "customer", "product")]))
    return joined.select(
        F.col("item_id").alias("row_id"), F.col("order_id").cast("string"), "order_date",
        F.col("customer_id").cast("string"), "customer_name", "city", "state", F.col("product_id").cast("string"),
        "category", "product_name", cents(line_amount()).cast("double").alias("sales"), "quantity",
        F.coalesce(F.col("discount_pct") / 100, F.lit(0)).cast("double").alias("discount"), missing.alias("missing"))


def shop_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the shop's order lines as flat sales lines, and beside them those with missing references."""
    out = new_run_dir(spark, "shop_sales_table")
    flat = materialize(flat_sales(*read_tables(spark, tables_dir, "shop_order_items", "shop_orders",
                                               "shop_customers", "shop_products")), "flat_sales")
    flat.drop("missing").write.parquet(f"{out}/lines")
    (flat.filter(F.size("missing") > 0).select("row_id", "order_id", "customer_id", "product_id", "missing")
     .write.parquet(f"{out}/missing_references"))
    return spark.read.parquet(f"{out}/lines")
