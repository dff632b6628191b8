"""Product prices over time, from the prices charged on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.ordering import with_latest
from mercato.session import materialize
from mercato.sources.tables import read_tables


def dated_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines with a product, a price and an order date."""
    dates = (orders.filter(F.col("order_date").isNotNull()).groupBy("order_id")
             .agg(F.min("order_date").alias("order_date")))
    return (items.filter(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()).join(dates, "order_id")
            .select("item_id", "order_id", "product_id", "order_date", "unit_price"))


def price_history(lines: DataFrame) -> DataFrame:
    """The periods in which a product kept its price.

    Its price on a day is the one on most of the day's lines, ties to the lowest;
    days without lines change nothing. ``off_price_lines`` counts the lines of a
    period charged at another price. The windows see one row per product and day.
    """
    prices = lines.groupBy("product_id", "order_date", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    days = prices.groupBy("product_id", "order_date").agg(
        F.sum("n").alias("line_count"),
        F.min(F.struct((-F.col("n")).alias("most"), F.col("unit_price").alias("price"))).alias("usual"))
    in_order = Window.partitionBy("product_id").orderBy("order_date")
    changes = F.coalesce(F.lag("usual.price").over(in_order) != F.col("usual.price"), F.lit(True))
    periods = (days.withColumn("changes", changes.cast("int"))
               .withColumn("period", F.sum("changes").over(in_order))
               .groupBy("product_id", "period")
               .agg(F.min("order_date").alias("valid_from"), F.first("usual.price").alias("unit_price"),
                    F.sum("line_count").alias("line_count"),
                    F.sum(F.col("line_count") + F.col("usual.most")).alias("off_price_lines")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "unit_price",
                          "line_count", "off_price_lines")


def charged_off_price(lines: DataFrame, history: DataFrame) -> DataFrame:
    """The lines charged at another price than the one in force on their date."""
    changes = history.select("product_id", F.col("valid_from").alias("order_date"),
                             F.col("unit_price").alias("price_in_force"))
    return (with_latest(lines, changes, "product_id", "order_date")
            .filter(F.col("unit_price") != F.col("price_in_force"))
            .withColumn("difference", F.col("unit_price") - F.col("price_in_force")))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's prices over time, and how many lines departed from them."""
    return price_history(dated_lines(*read_tables(spark, tables_dir, "shop_order_items", "shop_orders")))


def off_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line charged at another price than the product's price on that day."""
    lines = materialize(dated_lines(*read_tables(spark, tables_dir, "shop_order_items", "shop_orders")), "lines")
    return charged_off_price(lines, price_history(lines))
