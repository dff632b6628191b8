"""Analyses of the sales lines: what goes with losses, which columns follow from others, quartiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.dependencies import candidate_keys, column_dependencies
from mercato.session import materialize, new_run_dir
from mercato.sources.tables import read_table

LOSS_ATTRIBUTES = ("ship_mode", "segment", "region", "state", "category", "sub_category")
MEASURES = ("row_id", "sales", "quantity", "discount", "profit")
SKETCH_K = 2000  # a rank error of about 0.25 %
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


# ---------------------------------------------------------------- losses

def loss_drivers(lines: DataFrame) -> DataFrame:
    """How lines with above-mean sales lose money, per value of each attribute.

    ``lift`` compares a value's share of loss lines with that of all these lines,
    so it is above 1 where losses gather. NULL is a value; a NULL profit is no loss.
    """
    mean = lines.agg(F.avg("sales")).scalar()
    band = (F.when(F.col("discount") <= 0, "none").when(F.col("discount") <= 0.25, "up to 25%")
            .when(F.col("discount").isNotNull(), "over 25%"))
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in LOSS_ATTRIBUTES],
                     F.struct(F.lit("discount_band").alias("attribute"), band.alias("value")))
    loss = F.col("profit") < 0
    counted = (lines.filter(F.col("sales") > mean).select(F.explode(values).alias("v"), "profit")
               .groupBy("v.attribute", "v.value")
               .agg(F.count(F.lit(1)).alias("line_count"), F.count_if(loss).alias("loss_lines"),
                    F.coalesce(F.sum(F.when(loss, F.col("profit"))), F.lit(0.0)).alias("total_loss")))
    # The window sees one row per value of an attribute.
    every = Window.partitionBy("attribute")
    overall = F.sum("loss_lines").over(every) / F.sum("line_count").over(every)
    share = F.col("loss_lines") / F.col("line_count")
    return counted.select("attribute", "value", "line_count", "loss_lines", share.alias("loss_share"),
                          F.when(overall > 0, share / overall).alias("lift"), "total_loss")


def high_sales_loss_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which discounts, products, places and customers go with losses on high sales."""
    return loss_drivers(read_table(spark, tables_dir, "retail_lines"))


# ---------------------------------------------------------------- rules between columns

def sales_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which descriptive columns of the sales lines decide others, and how many lines break each rule."""
    lines = read_table(spark, tables_dir, "retail_lines")
    return column_dependencies(lines, [c for c in lines.columns if c not in MEASURES])


def sales_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of up to three columns that identify a sales line.

    Once over all lines, without NULL in a key, and once over lines that differ in
    more than their ``row_id``, since a repeated line hides every other key; there
    NULL is a value.
    """
    lines = read_table(spark, tables_dir, "retail_lines")
    distinct = materialize(lines.drop("row_id").distinct(), "distinct_lines")
    keys = {"all": candidate_keys(lines), "distinct": candidate_keys(distinct, with_nulls=True)}
    found = [(kind, ", ".join(key), len(key)) for kind in keys for key in keys[kind]]
    return spark.createDataFrame(found, "lines string, key_columns string, column_count int")


# ---------------------------------------------------------------- quartiles of any span

def monthly_sketches(lines: DataFrame) -> DataFrame:
    """One mergeable summary of ``sales`` per calendar month, with the exact number of values."""
    value = F.when(~F.isnan("sales"), F.col("sales"))
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    return (lines.filter(F.col("order_date").isNotNull()).groupBy(month.alias("month"))
            .agg(F.count(value).alias("n"), F.kll_sketch_agg_double(value, F.lit(SKETCH_K)).alias("sketch")))


def span_quartiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles over each month and the ``months`` - 1 before it, from the summaries alone.

    Merging doesn't add to the error, however many months a span has.
    """
    spans = F.explode(F.sequence(F.col("month"), F.col("month") + months - 1))
    merged = (sketches.select(spans.alias("last"), "n", "sketch")
              .join(sketches.select(F.col("month").alias("last")), "last")
              .groupBy("last").agg(F.sum("n").alias("n"), F.kll_merge_agg_double(
                  F.when(F.col("n") > 0, F.col("sketch")), F.lit(SKETCH_K)).alias("sketch")))
    return merged.select(
        F.floor(F.col("last") / 12).cast("int").alias("order_year"), (F.col("last") % 12 + 1).alias("order_month"), "n",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
          for name, q in QUARTILES.items()])


def sales_quartiles_any_span(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Store a summary per month, then answer the quartiles of every span of ``months`` from them."""
    store = new_run_dir(spark, "sales_quartiles_any_span")
    monthly_sketches(read_table(spark, tables_dir, "retail_lines")).write.parquet(store)
    return span_quartiles(spark.read.parquet(store), months)
