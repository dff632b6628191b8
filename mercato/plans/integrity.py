"""Shop integrity: the schema's declared constraints checked as bulk jobs.

The shop schema declares primary keys on all four tables, a required and
unique email of at most 100 characters, a positive product price, and three
references (orders to customers, lines to orders and to products). These jobs
list violations, quarantine violating rows, write clean tables, and remove
orphans with a cascade from missing customers to their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import constraints as C
from mercato.operators.constraints import Rule
from mercato.operators.tracked_rules import apply_change
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import PRIMARY_KEYS, read_table

SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")

# The longest email the customer table accepts, in characters.
EMAIL_MAX_LENGTH = 100


def shop_rules() -> list[Rule]:
    """The shop schema's declared constraints."""
    return [
        Rule("shop_customers", "pk_shop_customers", "primary_key", "customer_id"),
        Rule("shop_customers", "nn_customers_email", "not_null", "customer_id", column="email"),
        Rule("shop_customers", "uq_customers_email", "unique", "customer_id", column="email"),
        Rule("shop_customers", "len_customers_email", "length", "customer_id", column="email",
             limit=EMAIL_MAX_LENGTH),
        Rule("shop_products", "pk_shop_products", "primary_key", "product_id"),
        Rule("shop_products", "chk_products_unit_price", "check", "product_id",
             predicate=F.col("unit_price") > 0),
        Rule("shop_orders", "pk_shop_orders", "primary_key", "order_id"),
        Rule("shop_orders", "fk_orders_customer", "foreign_key", "order_id",
             column="customer_id", parent="shop_customers", parent_key="customer_id"),
        Rule("shop_order_items", "pk_shop_order_items", "primary_key", "item_id"),
        Rule("shop_order_items", "fk_order_items_order", "foreign_key", "item_id",
             column="order_id", parent="shop_orders", parent_key="order_id"),
        Rule("shop_order_items", "fk_order_items_product", "foreign_key", "item_id",
             column="product_id", parent="shop_products", parent_key="product_id"),
    ]


def shop_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four shop tables, read with their declared schemas."""
    return {name: read_table(spark, tables_dir, name) for name in SHOP_TABLES}


def audit(tables: dict[str, DataFrame], out_dir: str, rules: list[Rule] | None = None
          ) -> DataFrame:
    """Check every rule, write clean tables, a quarantine and counts per rule.

    Each table is flagged once (all of its rules per row) and written; clean
    rows, quarantined rows (one per broken rule) and the violation list are
    then read from that single written copy, so the checks run once.
    Returns the violations ``(table_name, rule, kind, row_key)``.
    """
    rules = rules if rules is not None else shop_rules()
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table in tables:
        key = PRIMARY_KEYS[table]
        flagged_path = f"{out_dir}/flagged/{table}"
        C.flag_rules(tables, table, rules).write.mode("errorifexists").parquet(flagged_path)
        flagged = spark.read.parquet(flagged_path)
        (flagged.filter(F.size("broken") == 0).drop("broken")
         .write.mode("errorifexists").parquet(f"{out_dir}/clean/{table}"))
        (flagged.filter(F.size("broken") > 0)
         .select(*[c for c in flagged.columns if c != "broken"], F.explode("broken").alias("_b"))
         .select("*", "_b.rule", "_b.kind").drop("_b")
         .write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{table}"))
        quarantined = spark.read.parquet(f"{out_dir}/quarantine/{table}")
        parts.append(quarantined.select(F.lit(table).alias("table_name"), "rule", "kind",
                                        F.col(key).alias("row_key")))
    found = reduce(DataFrame.unionByName, parts)
    (found.groupBy("table_name", "rule", "kind").agg(F.count(F.lit(1)).alias("violations"))
     .write.mode("errorifexists").parquet(f"{out_dir}/rule_counts"))
    return found


def find_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with NULL in a required column: every key, and the customer email."""
    required = [("shop_customers", "customer_id"), ("shop_customers", "email"),
                ("shop_products", "product_id"), ("shop_orders", "order_id"),
                ("shop_order_items", "item_id")]
    parts = [tables[t].filter(F.col(c).isNull()).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(PRIMARY_KEYS[t]).alias("row_key")) for t, c in required]
    return reduce(DataFrame.unionByName, parts)


def find_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key is NULL or repeated, with how many rows share the key."""
    parts = []
    for t in SHOP_TABLES:
        key = PRIMARY_KEYS[t]
        counted = C.with_occurrences(tables[t].select(key), [key])
        parts.append(counted.filter(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
            F.lit(t).alias("table_name"), F.col(key).alias("row_key"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def find_email_repeats(customers: DataFrame) -> DataFrame:
    """Customers whose exact email text is also another customer's."""
    return C.repeated_rows(customers, ["email"]).select("customer_id", "email", "occurrences")


def find_price_check(products: DataFrame) -> DataFrame:
    """Products with a zero or negative price; NULL passes the check."""
    return products.filter(F.col("unit_price") <= 0).select("product_id", "unit_price")


def find_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference names no row of the referenced table."""
    refs = [("shop_orders", "fk_orders_customer", "customer_id", "shop_customers", "customer_id"),
            ("shop_order_items", "fk_order_items_order", "order_id", "shop_orders", "order_id"),
            ("shop_order_items", "fk_order_items_product", "product_id", "shop_products",
             "product_id")]
    parts = [C.orphans(tables[t], col, tables[parent], pkey).select(
        F.lit(t).alias("table_name"), F.lit(rule).alias("rule"),
        F.col(PRIMARY_KEYS[t]).alias("row_key"), F.col(col).alias("missing_key"))
        for t, rule, col, parent, pkey in refs]
    return reduce(DataFrame.unionByName, parts)


def _present(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(F.col(col).alias(flag)).filter(F.col(flag).isNotNull()).distinct()


def orphan_cascade(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders of missing customers, then lines of missing orders or products.

    Returns ``(removed, remaining_orders, remaining_lines)``; ``removed`` has
    ``(table_name, row_key, reason)``. NULL references stay. A line failing
    both references is reported as ``missing_order``.
    """
    orders, items = tables["shop_orders"], tables["shop_order_items"]
    known_customers = _present(tables["shop_customers"], "customer_id", "_known_customer")
    orders = materialize(orders.join(
        known_customers, orders["customer_id"] == F.col("_known_customer"), "left"), "known_customers")
    order_gone = F.col("customer_id").isNotNull() & F.col("_known_customer").isNull()
    remaining_orders = orders.filter(~order_gone).drop("_known_customer")
    removed_orders = orders.filter(order_gone).select(
        F.lit("shop_orders").alias("table_name"), F.col("order_id").alias("row_key"),
        F.lit("missing_customer").alias("reason"))

    known_orders = _present(remaining_orders, "order_id", "_known_order")
    known_products = _present(tables["shop_products"], "product_id", "_known_product")
    lines = (items.join(known_orders, items["order_id"] == F.col("_known_order"), "left")
             .join(known_products, F.col("product_id") == F.col("_known_product"), "left"))
    no_order = F.col("order_id").isNotNull() & F.col("_known_order").isNull()
    no_product = F.col("product_id").isNotNull() & F.col("_known_product").isNull()
    reason = F.when(no_order, "missing_order").when(no_product, "missing_product")
    lines = materialize(lines.withColumn("_reason", reason), "line_reasons")
    remaining_lines = lines.filter(F.col("_reason").isNull()).select(*items.columns)
    removed_lines = lines.filter(F.col("_reason").isNotNull()).select(
        F.lit("shop_order_items").alias("table_name"), F.col("item_id").alias("row_key"),
        F.col("_reason").alias("reason"))
    return removed_orders.unionByName(removed_lines), remaining_orders, remaining_lines


# ---------------------------------------------------------------- entry points

def shop_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every declared rule of the shop, write clean and quarantine tables."""
    return audit(shop_tables(spark, tables_dir), new_run_dir(spark, "shop_integrity_audit"))


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with NULL in a required column."""
    return find_not_null(shop_tables(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose key is NULL or repeated."""
    return find_primary_key(shop_tables(spark, tables_dir))


def email_unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sharing their exact email text with another customer."""
    return find_email_repeats(read_table(spark, tables_dir, "shop_customers"))


def price_check_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a zero or negative price."""
    return find_price_check(read_table(spark, tables_dir, "shop_products"))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and lines referencing a missing customer, order or product."""
    return find_foreign_key(shop_tables(spark, tables_dir))


def orphan_cascade_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove orphans, write the cleaned orders and lines, and list what was removed."""
    out = new_run_dir(spark, "orphan_cascade_cleanup")
    removed, orders, lines = orphan_cascade(shop_tables(spark, tables_dir))
    orders.write.mode("errorifexists").parquet(f"{out}/shop_orders")
    lines.write.mode("errorifexists").parquet(f"{out}/shop_order_items")
    removed.write.mode("errorifexists").parquet(f"{out}/removed")
    return spark.read.parquet(f"{out}/removed")


def staged_load_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which declared rules would be broken or mended by loading all staged rows as they are.

    The staged sign-ups, orders and lines are counted against the shop's tables.
    A repeated key or email, an order without its customer and the like appear
    with the rows that break the rule before and after; so does a missing
    customer who has now signed up.
    """
    store = new_run_dir(spark, "staged_load_preview")
    apply_change(spark, store, shop_rules(), shop_tables(spark, tables_dir))
    staged = {"shop_customers": "signups", "shop_orders": "batch_orders", "shop_order_items": "batch_items"}
    return apply_change(spark, store, shop_rules(),
                        {table: read_table(spark, tables_dir, name) for table, name in staged.items()})
