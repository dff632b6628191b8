"""Sales-line reports: trends, rankings, losses, discounts, keys and late data.

``retail_lines`` holds one row per order line. ``row_id`` follows arrival;
``order_id`` repeats across the lines of an order; customers are often
grouped by name, so namesakes merge. Money is DOUBLE; discounts are fractions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import closed_range
from mercato.operators import cleaning, profiling
from mercato.operators.ordering import prior_running_max, rank_small, top_k
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table


class LoadCheckError(ValueError):
    """The sales table does not have the key it is required to have."""


def retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales lines, read with their declared schema."""
    return read_table(spark, tables_dir, "retail_lines")


def _year_month(date_col: str = "order_date") -> list[Column]:
    return [F.year(date_col).alias("order_year"), F.month(date_col).alias("order_month")]


# ---------------------------------------------------------------- grouped reports

def monthly_trend(lines: DataFrame) -> DataFrame:
    """Line count and sales per calendar month, ranked in date order (NULL date last).

    Months without lines are absent. The rank window sees one row per month.
    """
    monthly = lines.groupBy(*_year_month()).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sales").alias("total_sales"))
    return rank_small(monthly, [F.col("order_year").asc_nulls_last(),
                                F.col("order_month").asc_nulls_last()])


def category_monthly(lines: DataFrame) -> DataFrame:
    """Lines, sales and profit per category and calendar month."""
    return lines.groupBy("category", *_year_month()).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"))


def discount_bands(lines: DataFrame) -> DataFrame:
    """Per discount value: lines, sales, profit, loss-making lines and their share."""
    return (lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"))
        .withColumn("loss_share", F.col("loss_lines") / F.col("line_count")))


def region_category(lines: DataFrame) -> DataFrame:
    """Sales, profit and margin (profit / sales, NULL for no or zero sales)."""
    sums = lines.groupBy("region", "category").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    margin = F.when(F.col("total_sales") != 0, F.col("total_profit") / F.col("total_sales"))
    return sums.withColumn("margin", margin)


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the largest total sales, ties by name.

    Partial sums per name are combined before the shuffle, so a name holding a
    large share of lines costs one row per partition; the top-k then keeps at
    most ``k`` rows per partition.
    """
    sums = lines.groupBy("customer_name").agg(F.sum("sales").alias("total_sales"))
    return top_k(sums, k, [F.col("total_sales").desc_nulls_last(),
                           F.col("customer_name").asc_nulls_last()])


def multi_line(lines: DataFrame) -> DataFrame:
    """``order_id`` values on more than one line (NULL is one value)."""
    return (lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def namesakes(lines: DataFrame) -> DataFrame:
    """Customer names used by more than one customer id."""
    return (lines.filter(F.col("customer_name").isNotNull()).groupBy("customer_name")
            .agg(F.count_distinct("customer_id").alias("customer_ids"),
                 F.count(F.lit(1)).alias("line_count"))
            .filter(F.col("customer_ids") > 1))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products on the same order, with the lift over chance.

    An order counts once for a product, however many of its lines name it. Only
    products of one order are paired, so the pairs are those of the result.
    """
    baskets = materialize(lines.select("order_id", "product_id").dropna().distinct(), "baskets")
    orders = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        sold = baskets.groupBy(F.col("product_id").alias(f"product_{side}")).agg(
            F.count(F.lit(1)).alias(f"orders_{side}"))
        pairs = pairs.join(sold, f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b") / orders
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together") / expected).alias("lift"))


def distinct_where(lines: DataFrame, col: str, **equals: str) -> DataFrame:
    """Distinct values of ``col`` among rows whose columns equal the given values."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return lines.filter(cond).select(col).distinct()


# ---------------------------------------------------------------- line filters

def high_sales_losses(lines: DataFrame) -> DataFrame:
    """Lines with sales above the mean of all lines that still lost money."""
    mean = lines.agg(F.avg("sales")).scalar()
    return lines.filter((F.col("sales") > mean) & (F.col("profit") < 0))


def in_date_range(lines: DataFrame, lo: str | dt.date = "2024-01-01",
                  hi: str | dt.date = "2024-01-31") -> DataFrame:
    """Lines ordered from ``lo`` to ``hi``, both included (pushed to the scan)."""
    return lines.filter(closed_range("order_date", lo, hi))


def discounted_above(lines: DataFrame, min_discount: float = 0.25) -> DataFrame:
    """Lines discounted strictly above a fraction."""
    return lines.filter(F.col("discount") > F.lit(min_discount))


# ---------------------------------------------------------------- data quality

def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines repeating an earlier line's content (every column but ``row_id``)."""
    return cleaning.earlier_repeats(lines, "row_id", "first_row_id")


def late_lines(lines: DataFrame, lag_days: int = 30) -> DataFrame:
    """Lines whose order date is more than ``lag_days`` before an earlier arrival's.

    ``high_mark`` is the latest order date among lines with a lower
    ``row_id``; it comes from a distributed prefix maximum, not a single
    ordered window over the whole table.
    """
    marked = prior_running_max(lines.select("row_id", "order_date"), "row_id", "order_date",
                               "high_mark")
    late = marked.filter(F.col("order_date").isNotNull()
                         & (F.col("order_date") < F.date_sub("high_mark", lag_days)))
    return late.select("row_id", "order_date", "high_mark",
                       F.datediff("high_mark", "order_date").cast("int").alias("days_late"))


def load_profile(lines: DataFrame) -> DataFrame:
    """Row and column count, candidate-key distinct counts and NULL counts, in one pass."""
    return lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(lines.columns)).cast("int").alias("column_count"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
        F.count_if(F.col("row_id").isNull()).alias("null_row_ids"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        (F.count(F.lit(1)) - F.count("sales")).alias("_null_sales_by_difference"))


def checked_load(lines: DataFrame) -> DataFrame:
    """Profile the table and fail unless ``row_id`` is a non-NULL unique key.

    The one-row profile is computed once; the returned frame holds it.
    """
    row = load_profile(lines).first()
    if row["null_sales"] != row["_null_sales_by_difference"]:
        raise LoadCheckError("NULL sales counted two ways disagree")
    if row["null_row_ids"] or row["distinct_row_ids"] != row["row_count"]:
        raise LoadCheckError(
            f"row_id is not a key: {row['null_row_ids']} NULL, "
            f"{row['row_count'] - row['distinct_row_ids']} repeated or NULL rows")
    spark = lines.sparkSession
    values = [row[c] for c in ("row_count", "column_count", "distinct_row_ids",
                               "distinct_order_ids", "null_row_ids", "null_sales")]
    return spark.createDataFrame([values], "row_count bigint, column_count int, "
                                 "distinct_row_ids bigint, distinct_order_ids bigint, "
                                 "null_row_ids bigint, null_sales bigint")


def key_figures(lines: DataFrame) -> DataFrame:
    """The headline figures of the sales analysis in one row.

    Each figure is its own aggregation, attached as a scalar subquery to the
    one-row base aggregate; no join or cross product is involved.
    """
    mean_sales = lines.agg(F.avg("sales")).scalar()
    top = top_customers(lines.filter(F.col("customer_name").isNotNull()), 1)
    multi = multi_line(lines).agg(F.count(F.lit(1))).scalar()
    base = lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if((F.col("sales") > mean_sales) & (F.col("profit") < 0))
        .alias("high_sales_loss_lines"),
        F.count_if(F.col("discount") > 0.25).alias("high_discount_lines"))
    return base.select(
        "line_count", "null_sales",
        top.select("customer_name").scalar().alias("top_customer_name"),
        top.select("total_sales").scalar().alias("top_customer_sales"),
        "high_sales_loss_lines", "high_discount_lines",
        multi.alias("multi_line_orders"))


# ---------------------------------------------------------------- estimates

def approx_monthly_customers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact line count and estimated distinct customers per month (HLL sketches)."""
    return lines.groupBy(*_year_month()).agg(
        F.count(F.lit(1)).alias("line_count"),
        profiling.approx_distinct("customer_id", lg_config_k).alias("approx_customers"))


def approx_keys(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact row count beside estimated distinct counts of the candidate keys."""
    est = profiling.distinct_counts(lines, ["order_id", "customer_id", "product_id", "row_id"],
                                    approx=True, lg_config_k=lg_config_k, prefix="_a_")
    return est.select("row_count", F.col("_a_order_id").alias("approx_order_ids"),
                      F.col("_a_customer_id").alias("approx_customer_ids"),
                      F.col("_a_product_id").alias("approx_product_ids"),
                      F.col("_a_row_id").alias("approx_row_ids"))


def exact_keys(lines: DataFrame) -> DataFrame:
    """Exact row count beside exact distinct counts of the candidate keys."""
    exact = profiling.distinct_counts(lines, ["order_id", "customer_id", "product_id", "row_id"],
                                      prefix="_e_")
    return exact.select("row_count", F.col("_e_order_id").alias("order_ids"),
                        F.col("_e_customer_id").alias("customer_ids"),
                        F.col("_e_product_id").alias("product_ids"),
                        F.col("_e_row_id").alias("row_ids"))


def shipping_delay(lines: DataFrame) -> DataFrame:
    """Per ship mode: lines, lines without a ship date, mean and longest days to ship."""
    days = F.datediff("ship_date", "order_date")
    return lines.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped_lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).cast("int").alias("max_days_to_ship"))


# ---------------------------------------------------------------- entry points

def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, sales and profit per category and month."""
    return category_monthly(retail_lines(spark, tables_dir))


def discount_band_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and loss-making lines per discount value."""
    return discount_bands(retail_lines(spark, tables_dir))


def region_category_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and margin per region and category."""
    return region_category(retail_lines(spark, tables_dir))


def repeated_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeating an earlier line's content, with the first row_id."""
    return repeated_lines(retail_lines(spark, tables_dir))


def customer_name_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names shared by several customer ids."""
    return namesakes(retail_lines(spark, tables_dir))


def late_arriving_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines ordered more than 30 days before an earlier arrival's order date."""
    return late_lines(retail_lines(spark, tables_dir))


def sales_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load profile of the sales lines; fails unless row_id is a key."""
    return checked_load(retail_lines(spark, tables_dir))


def sales_key_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the headline figures, write them as a report table and return it."""
    out = new_run_dir(spark, "sales_key_figures")
    key_figures(retail_lines(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def distinct_products_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products sold in the West region's Technology category."""
    return distinct_where(retail_lines(spark, tables_dir), "product_name",
                          region="West", category="Technology")


def high_sales_loss_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with above-mean sales that lost money."""
    return high_sales_losses(retail_lines(spark, tables_dir))


def distinct_customers_state_category(spark: SparkSession, tables_dir: str,
                                      state: str | None = None,
                                      category: str = "Furniture") -> DataFrame:
    """Distinct customer names in a state buying a category.

    Without a ``state`` it is Florida or, where no line has it, the state with the
    most lines.
    """
    lines = retail_lines(spark, tables_dir)
    state_value = F.lit(state) if state is not None else profiling.most_common(lines, "state", "Florida")
    return (lines.filter((F.col("state") == state_value) & (F.col("category") == category))
            .select("customer_name").distinct())


def lines_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines ordered in January 2024."""
    return in_date_range(retail_lines(spark, tables_dir))


def high_discount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines discounted above 25%."""
    return discounted_above(retail_lines(spark, tables_dir))


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sales per month, ranked in date order."""
    return monthly_trend(retail_lines(spark, tables_dir))


def top_customers_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer names with the largest sales."""
    return top_customers(retail_lines(spark, tables_dir))


def multi_line_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on more than one line."""
    return multi_line(retail_lines(spark, tables_dir))


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and estimated distinct customers per month."""
    return approx_monthly_customers(retail_lines(spark, tables_dir))


def approx_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and estimated distinct counts of the candidate keys."""
    return approx_keys(retail_lines(spark, tables_dir))


def exact_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact distinct counts of the candidate keys."""
    return exact_keys(retail_lines(spark, tables_dir))


def shipping_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and days from order to shipping per ship mode."""
    return shipping_delay(retail_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of products that share an order, with counts and lift."""
    return bought_together(read_table(spark, tables_dir, "retail_lines"))
