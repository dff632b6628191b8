"""Models over the sales lines: which lines lose money, and next months' sales.

Both are Spark jobs end to end: the classifier is a Spark ML pipeline trained
on the executors, and the forecast is a handful of aggregations per region and
calendar month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.sources.tables import read_table

# Text attributes of a line the classifier learns from.
CATEGORICAL_FEATURES = ("category", "sub_category", "region", "segment", "ship_mode")
# Numeric attributes; ship_days is derived from the order and ship dates.
NUMERIC_FEATURES = ("discount", "quantity", "sales", "ship_days")


@dataclass
class LossModel:
    model: PipelineModel
    cutoff: dt.date


def _features(lines: DataFrame) -> DataFrame:
    return lines.withColumn("ship_days", F.datediff("ship_date", "order_date").cast("double")
                            ).withColumns({c: F.col(c).cast("double") for c in
                                           ("discount", "quantity", "sales")})


def loss_pipeline() -> Pipeline:
    """Index and one-hot encode the text attributes, impute numbers, logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001),
    ]
    return Pipeline(stages=stages)


def train_loss_model(lines: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1)) -> LossModel:
    """Fit on lines ordered before ``cutoff`` with a known profit; label is profit < 0."""
    train = _features(lines).filter((F.col("order_date") < F.lit(cutoff))
                                    & F.col("profit").isNotNull())
    train = train.withColumn("label", (F.col("profit") < 0).cast("double"))
    return LossModel(loss_pipeline().fit(train), cutoff)


def score_lines(model: LossModel, lines: DataFrame) -> DataFrame:
    """Loss probability and prediction for every line ordered on or after the cutoff."""
    recent = _features(lines).filter(F.col("order_date") >= F.lit(model.cutoff))
    scored = model.model.transform(recent)
    prob = vector_to_array("probability")[1]
    return scored.select("row_id", prob.alias("loss_probability"),
                         (prob >= 0.5).alias("predicted_loss"), "profit")


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of scored lines with known profit whose prediction was right."""
    known = scored.filter(F.col("profit").isNotNull())
    right = F.col("predicted_loss") == (F.col("profit") < 0)
    return known.agg(F.count(F.lit(1)).alias("scored_with_profit"),
                     F.avg(right.cast("double")).alias("accuracy"),
                     F.avg((F.col("profit") < 0).cast("double")).alias("loss_rate"))


def loss_line_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, score the recent lines, write scores and accuracy, and return the scores."""
    out = new_run_dir(spark, "loss_line_classifier")
    lines = read_table(spark, tables_dir, "retail_lines")
    model = train_loss_model(lines)
    score_lines(model, lines).write.mode("errorifexists").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    accuracy(scores).coalesce(1).write.mode("errorifexists").parquet(f"{out}/accuracy")
    return scores.select("row_id", "loss_probability", "predicted_loss")


# ---------------------------------------------------------------- forecast

def monthly_region_sales(lines: DataFrame) -> DataFrame:
    """Sales per region and month start (lines without a date are left out)."""
    return (lines.filter(F.col("order_date").isNotNull())
            .groupBy("region", F.trunc("order_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))


def seasonal_forecast(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months after each region's last month.

    The forecast of a month is the region's mean monthly sales over its last
    twelve months, times the seasonal index of that calendar month (its mean
    sales over all years divided by the overall monthly mean), times the
    year-on-year growth of the last twelve months, compounded per month ahead.
    Regions without a full prior year use a growth of 1. Sales without a region
    are forecast together, as the NULL region.
    """
    of_region = Window.partitionBy("region")
    hist = monthly.withColumns({"_last": F.max("month").over(of_region),
                                "history_months": F.count(F.lit(1)).over(of_region)})
    age = F.months_between("_last", "month")
    level = hist.groupBy("region", "_last", "history_months").agg(
        F.avg(F.when(age < 12, F.col("sales"))).alias("_level"),
        F.sum(F.when(age < 12, F.col("sales"))).alias("_recent"),
        F.sum(F.when((age >= 12) & (age < 24), F.col("sales"))).alias("_prior"),
        F.count(F.when((age >= 12) & (age < 24), F.lit(1))).alias("_prior_months"),
        F.avg("sales").alias("_mean"))
    season = hist.groupBy("region", F.month("month").alias("_cal")).agg(
        F.avg("sales").alias("_month_mean"))
    growth = F.when((F.col("_prior_months") == 12) & (F.col("_prior") > 0),
                    F.col("_recent") / F.col("_prior")).otherwise(F.lit(1.0))
    ahead = (level.withColumn("_growth", growth)
             .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("_month", F.add_months("_last", F.col("months_ahead"))))
    joined = ahead.join(season, ahead["region"].eqNullSafe(season["region"])
                        & (F.month(ahead["_month"]) == season["_cal"]), "left")
    index = F.coalesce(F.col("_month_mean") / F.col("_mean"), F.lit(1.0))
    forecast = (F.col("_level") * index
                * F.pow(F.col("_growth"), F.col("months_ahead") / F.lit(12.0)))
    return joined.select(
        ahead["region"], F.year("_month").alias("forecast_year"),
        F.month("_month").alias("forecast_month"), "months_ahead",
        forecast.alias("forecast_sales"), "history_months")


def monthly_sales_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    """Six months of seasonal sales forecasts per region."""
    lines = read_table(spark, tables_dir, "retail_lines")
    return seasonal_forecast(monthly_region_sales(lines), horizon)
