"""Shop database jobs: lookups, filters, aggregates, joins and order reports.

The shop is four tables: ``shop_customers``, ``shop_products``, ``shop_orders``
and ``shop_order_items``. Text is compared exactly: 'Delivered', 'delivered'
and 'Delivered ' are three statuses. Money is DECIMAL(10,2) and is summed
exactly as DECIMAL.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import closed_range, half_open, in_year
from mercato.functions.text import folded_form, normal_form
from mercato.operators.cleaning import tier_by_threshold
from mercato.operators.constraints import repeated_rows
from mercato.operators.ordering import rank_small
from mercato.operators.profiling import most_common
from mercato.session import new_run_dir
from mercato.sources.files import read_date_range, write_date_clustered
from mercato.sources.layouts import read_interleaved, write_interleaved
from mercato.sources.tables import SCHEMAS, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def line_amount(quantity: str = "quantity", price: str = "unit_price",
                discount_pct: str = "discount_pct") -> Column:
    """``quantity * price * (100 - discount%)`` as an exact DECIMAL, 100 times the amount.

    Summing these and dividing by 100 once keeps the whole computation exact;
    a NULL discount counts as 0.
    """
    pct = F.coalesce(F.col(discount_pct), F.lit(0).cast("decimal(5,2)"))
    return F.col(quantity).cast("decimal(10,0)") * F.col(price) * (F.lit(100) - pct)


def cents(total_times_100: Column) -> Column:
    """A sum of ``line_amount`` values as money, rounded half away from zero to cents."""
    return F.round(total_times_100 / F.lit(100), 2).cast("decimal(20,2)")


# ---------------------------------------------------------------- scans and filters

def orders_in_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return orders.filter(F.col("status") == F.lit(status))


def products_in_category_above(products: DataFrame, category: str = "Electronics",
                               min_price: float = 2000) -> DataFrame:
    """Products of one category (exact text) priced above a bound."""
    return products.filter((F.col("category") == F.lit(category))
                           & (F.col("unit_price") > F.lit(min_price)))


def customers_joined_in_year(customers: DataFrame, year: int, state: Column | str) -> DataFrame:
    """Customers who joined in ``year`` (as a range the scan can use) in ``state``."""
    state_col = state if isinstance(state, Column) else F.lit(state)
    return customers.filter(in_year("join_date", year) & (F.col("state") == state_col))


def customers_joined_between(customers: DataFrame, start: str | dt.date = "2024-01-01",
                             end: str | dt.date = "2025-01-01") -> DataFrame:
    """Customers with ``start <= join_date < end``."""
    return customers.filter(half_open("join_date", start, end))


def orders_in_window_excluding(orders: DataFrame, lo: str | dt.date = "2024-08-10",
                               hi: str | dt.date = "2024-08-25",
                               excluded: str = "Cancelled") -> DataFrame:
    """Orders placed from ``lo`` to ``hi`` (inclusive) whose status is not ``excluded``.

    ``!=`` is false for a NULL status, so NULL never qualifies.
    """
    return orders.filter(closed_range("order_date", lo, hi) & (F.col("status") != excluded))


# ---------------------------------------------------------------- aggregates

def category_average(products: DataFrame) -> DataFrame:
    """Mean unit price per category (exact text, NULL one group), as DOUBLE.

    The exact DECIMAL sum is divided by the count once.
    """
    return products.groupBy("category").agg(
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_price"))


def category_range(products: DataFrame) -> DataFrame:
    """Cheapest and dearest non-NULL unit price per category."""
    return products.groupBy("category").agg(F.min("unit_price").alias("cheapest"),
                                            F.max("unit_price").alias("most_expensive"))


def status_revenue(orders: DataFrame) -> DataFrame:
    """Orders and exact revenue per status, ranked by revenue (NULL last), then status."""
    grouped = orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"),
                                           F.sum("total_amount").alias("revenue"))
    return rank_small(grouped, [F.col("revenue").desc_nulls_last(),
                                F.col("status").asc_nulls_last()])


def delivered_split(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Counts of one status and of every other non-NULL status, in one pass."""
    s = F.col("status")
    return orders.agg(F.count_if(s == status).alias("delivered"),
                      F.count_if(s.isNotNull() & (s != status)).alias("not_delivered"))


# ---------------------------------------------------------------- joins

def orders_with_names(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers with the customer's name (inner join)."""
    c = customers.select("customer_id", "first_name", "last_name")
    return orders.join(c, "customer_id").select("order_id", "order_date", "first_name",
                                                "last_name", "total_amount")


def _unordered_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order: an anti join against the distinct ordering customers.

    The distinct ids are combined inside each partition first, so a customer
    with a large share of the orders is one row before the shuffle.
    """
    ordering = (orders.select(F.col("customer_id").alias("_ordering"))
                .filter(F.col("_ordering").isNotNull()).distinct())
    return customers.join(ordering, F.col("customer_id") == F.col("_ordering"), "left_anti")


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each of its orders, or one row of NULLs (a left join).

    Written as the inner join plus the customers without orders: Spark can
    split a skewed key on either side of an inner join, but not on the
    non-preserved side of a left join, and here the orders side is the one a
    busy customer makes skewed.
    """
    cols = ["customer_id", "first_name", "last_name", "order_id", "total_amount"]
    c = customers.select("customer_id", "first_name", "last_name")
    matched = orders.select("customer_id", "order_id", "total_amount").join(c, "customer_id")
    alone = _unordered_customers(c, orders).select(
        "customer_id", "first_name", "last_name", F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"))
    return matched.select(*cols).unionByName(alone.select(*cols))


def lines_with_products(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order and product both exist, with the product's name.

    The orders join adds no column but drops lines of unknown orders, so it is
    a semi join.
    """
    known = items.join(orders.select("order_id"), "order_id", "left_semi")
    return known.join(products.select("product_id", "product_name"), "product_id").select(
        "item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct")


def orders_with_optional_names(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order, with the customer's name where the customer exists.

    The orders are the preserved side of the outer join, which is the side
    Spark can split when one customer has a large share of the orders.
    """
    c = customers.select("customer_id", "first_name", "last_name")
    return orders.select("order_id", "customer_id").join(c, "customer_id", "left").select(
        "order_id", "customer_id", "first_name", "last_name")


def customers_orders_audit(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched customer-order pairs and the unmatched rows of both sides (a full join).

    Written as orders left-joined to customers (every order, matched or not)
    plus the customers without orders, so that a skewed customer id on the
    orders side can be split, which a full outer join does not allow.
    """
    c = customers.select(F.col("customer_id").alias("_cid"), "first_name")
    o = orders.select("order_id", F.col("customer_id").alias("order_customer_id"))
    every_order = o.join(c, F.col("order_customer_id") == F.col("_cid"), "left").select(
        F.col("_cid").alias("customer_id"), "first_name", "order_id", "order_customer_id")
    alone = _unordered_customers(customers.select("customer_id", "first_name"), orders).select(
        "customer_id", "first_name", F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_customer_id"))
    return every_order.unionByName(alone)


# ---------------------------------------------------------------- order reports

def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: orders, delivered revenue and first and last order dates.

    Orders are aggregated per customer before the join, so a customer with a
    large share of the orders is one row by then.
    """
    per_customer = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.when(F.col("status") == "Delivered", F.col("total_amount")))
        .alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("delivered_revenue", F.lit(0)).cast("decimal(20,2)")
        .alias("delivered_revenue"),
        "first_order_date", "last_order_date")


def lines_of_orders_in_status(items: DataFrame, orders: DataFrame, status: str) -> DataFrame:
    """Lines whose order exists with exactly ``status``."""
    wanted = orders.filter(F.col("status") == status).select("order_id")
    return items.join(wanted, "order_id", "left_semi")


def product_sales(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold and exact revenue per product over delivered orders (0 if none)."""
    counted = lines_of_orders_in_status(items, orders, "Delivered")
    per_product = counted.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum(line_amount()).alias("_amount100"))
    joined = products.select("product_id", "product_name").join(per_product, "product_id", "left")
    return joined.select(
        "product_id", "product_name",
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(cents(F.col("_amount100")), F.lit(0).cast("decimal(20,2)")).alias("revenue"))


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's stated total against the exact sum of its lines."""
    per_order = items.groupBy("order_id").agg(F.sum(line_amount()).alias("_amount100"))
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id")
    lines_total = cents(F.col("_amount100"))
    diff = (F.col("total_amount") - F.col("lines_total")).cast("decimal(20,2)")
    return (joined.withColumn("lines_total", lines_total).withColumn("difference", diff)
            .select("order_id", "total_amount", "lines_total", "difference",
                    (F.col("difference") == 0).alias("matches")))


def stock_shortfall(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products whose stock cannot cover the quantity on pending orders."""
    pending = lines_of_orders_in_status(items, orders, "Pending").groupBy("product_id").agg(
        F.sum("quantity").alias("pending_qty"))
    joined = products.select("product_id", "stock_qty").join(pending, "product_id")
    uncovered = F.col("stock_qty").isNull() | (F.col("stock_qty") < F.col("pending_qty"))
    short = joined.filter((F.col("pending_qty") > 0) & uncovered)
    return short.select("product_id", "stock_qty", F.col("pending_qty").cast("long"),
                        (F.col("pending_qty") - F.col("stock_qty")).cast("long").alias("shortfall"))


# ---------------------------------------------------------------- text variants

def email_duplicates_ignoring_case(customers: DataFrame) -> DataFrame:
    """Customers whose email matches another's once case and outer white space are ignored."""
    keyed = customers.select("customer_id", "email", folded_form("email").alias("email_key"))
    return repeated_rows(keyed.filter(F.col("email_key") != ""), ["email_key"])


def variant_groups(column_name: str, values: DataFrame, col: str) -> DataFrame:
    """Raw values of one column whose normal form is shared by other raw values."""
    raw = values.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    raw = raw.withColumn("normal_form", normal_form("raw_value"))
    variants = raw.groupBy("normal_form").agg(F.count(F.lit(1)).alias("variants")).filter(
        F.col("variants") >= 2)
    return raw.join(variants, "normal_form").select(
        F.lit(column_name).alias("column_name"), "raw_value", "normal_form", "row_count",
        "variants")


# ---------------------------------------------------------------- entry points

def shop_customers_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table as stored."""
    return _t(spark, tables_dir, "shop_customers")


def customer_names_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and cities of all customers."""
    return _t(spark, tables_dir, "shop_customers").select("first_name", "last_name", "city")


def distinct_product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct product categories."""
    return _t(spark, tables_dir, "shop_products").select("category").distinct()


def delivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status is exactly Delivered."""
    return orders_in_status(_t(spark, tables_dir, "shop_orders"))


def category_price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electronics products priced above 2000."""
    return products_in_category_above(_t(spark, tables_dir, "shop_products"))


def customers_joined_year_state(spark: SparkSession, tables_dir: str, year: int = 2024,
                                state: str | None = None) -> DataFrame:
    """Customers who joined in ``year`` and live in ``state``.

    Without a ``state`` it is Maharashtra or, where nobody lives there, the state
    with the most customers.
    """
    customers = _t(spark, tables_dir, "shop_customers")
    chosen = state if state is not None else most_common(customers, "state", "Maharashtra")
    return customers_joined_in_year(customers, year, chosen)


def customers_joined_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who joined in 2024, as a half-open date range."""
    return customers_joined_between(_t(spark, tables_dir, "shop_customers"))


def orders_window_not_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of 10-25 August 2024 that are not Cancelled."""
    return orders_in_window_excluding(_t(spark, tables_dir, "shop_orders"))


def orders_date_clustered(spark: SparkSession, tables_dir: str, lo: str = "2024-01-01",
                          hi: str = "2024-01-31", num_files: int | None = None) -> DataFrame:
    """Write a date-clustered copy of the orders, then read one date range from it.

    The copy is cut into ``num_files`` date ranges (by default one per shuffle
    partition of the session) inside month folders.
    """
    out = new_run_dir(spark, "orders_date_clustered")
    files = num_files or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    write_date_clustered(_t(spark, tables_dir, "shop_orders"), "order_date", out, files)
    return read_date_range(spark, out, SCHEMAS["shop_orders"], "order_date", lo, hi)


def latest_order_context(spark: SparkSession, tables_dir: str, days: int = 7, num_files: int | None = None) -> DataFrame:
    """What surrounds the latest order: all orders of its last ``days`` days, and all orders of its customer.

    Both are read from a copy of the orders laid out by date and customer, each
    from the few files that can hold them. ``lookup`` says which of the two a row
    answers; an order can answer both. The latest order is the one with the
    greatest date, then id, then customer, among those with a date and a customer.
    """
    orders = _t(spark, tables_dir, "shop_orders")
    latest = orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL").agg(
        F.max(F.struct("order_date", "order_id", "customer_id")).alias("o")).select("o.*").first()
    if latest["order_date"] is None:
        return orders.limit(0).select(F.lit("").alias("lookup"), "*")
    out = new_run_dir(spark, "latest_order_context")
    write_interleaved(orders, ["order_date", "customer_id"], out,
                      num_files or int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    lookups = {"latest_days": {"order_date": (latest["order_date"] - dt.timedelta(days - 1), latest["order_date"])},
               "customer": {"customer_id": (latest["customer_id"], latest["customer_id"])}}
    found = [read_interleaved(spark, out, SCHEMAS["shop_orders"], wanted).select(F.lit(name).alias("lookup"), "*")
             for name, wanted in lookups.items()]
    return found[0].unionAll(found[1])


def count_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders."""
    return _t(spark, tables_dir, "shop_orders").agg(F.count(F.lit(1)).alias("total_orders"))


def delivered_revenue(spark: SparkSession, tables_dir: str, status: str = "Delivered"
                      ) -> DataFrame:
    """Exact revenue of the orders in one status (Delivered)."""
    orders = orders_in_status(_t(spark, tables_dir, "shop_orders"), status)
    return orders.agg(F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"))


def category_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per product category."""
    return category_average(_t(spark, tables_dir, "shop_products"))


def revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per status, ranked by revenue."""
    return status_revenue(_t(spark, tables_dir, "shop_orders"))


def category_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest unit price per category."""
    return category_range(_t(spark, tables_dir, "shop_products"))


def categories_avg_price_above(spark: SparkSession, tables_dir: str, bound: float = 2000
                               ) -> DataFrame:
    """Categories whose mean unit price exceeds a bound (2000)."""
    return category_average(_t(spark, tables_dir, "shop_products")).filter(
        F.col("avg_price") > bound)


def orders_with_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of known customers with the customer's name."""
    return orders_with_names(_t(spark, tables_dir, "shop_orders"),
                             _t(spark, tables_dir, "shop_customers"))


def customers_left_join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with its orders, or one empty row."""
    return customers_with_orders(_t(spark, tables_dir, "shop_customers"),
                                 _t(spark, tables_dir, "shop_orders"))


def order_lines_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of known orders and products with the product name."""
    return lines_with_products(_t(spark, tables_dir, "shop_order_items"),
                               _t(spark, tables_dir, "shop_orders"),
                               _t(spark, tables_dir, "shop_products"))


def orders_right_join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's name where known."""
    return orders_with_optional_names(_t(spark, tables_dir, "shop_orders"),
                                      _t(spark, tables_dir, "shop_customers"))


def customers_full_join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched customer-order pairs and the unmatched rows of both sides."""
    return customers_orders_audit(_t(spark, tables_dir, "shop_customers"),
                                  _t(spark, tables_dir, "shop_orders"))


def product_fixed_price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in fixed price tiers (below 1000, up to 3000, above)."""
    products = _t(spark, tables_dir, "shop_products")
    return tier_by_threshold(products, "unit_price").select(
        "product_id", "product_name", "unit_price", "price_tier")


def delivered_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and not-delivered order counts."""
    return delivered_split(_t(spark, tables_dir, "shop_orders"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, delivered revenue, first and last order dates."""
    return customer_summary(_t(spark, tables_dir, "shop_customers"),
                            _t(spark, tables_dir, "shop_orders"))


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: units and exact revenue over delivered orders."""
    return product_sales(_t(spark, tables_dir, "shop_products"),
                         _t(spark, tables_dir, "shop_orders"),
                         _t(spark, tables_dir, "shop_order_items"))


def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's stated total against the exact sum of its lines."""
    return reconcile_totals(_t(spark, tables_dir, "shop_orders"),
                            _t(spark, tables_dir, "shop_order_items"))


def stock_shortfall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stock cannot cover their pending orders."""
    return stock_shortfall(_t(spark, tables_dir, "shop_products"),
                           _t(spark, tables_dir, "shop_orders"),
                           _t(spark, tables_dir, "shop_order_items"))


def email_duplicates_ignoring_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose email matches another's ignoring case and outer spaces."""
    return email_duplicates_ignoring_case(_t(spark, tables_dir, "shop_customers"))


def text_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of category, state and status columns that split only by case or spaces."""
    sources = [("listings.category", "listings", "category"),
               ("shop_products.category", "shop_products", "category"),
               ("shop_customers.state", "shop_customers", "state"),
               ("shop_orders.status", "shop_orders", "status")]
    parts = [variant_groups(name, _t(spark, tables_dir, table).select(col), col)
             for name, table, col in sources]
    return reduce(DataFrame.unionByName, parts)
