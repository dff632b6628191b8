"""Numbering and quantiles on enough rows for many range partitions."""

import datetime as dt

from pyspark.sql import functions as F
from mercato.operators import profiling
from mercato.plans import models


def test_many_categories_are_numbered_once_each(spark):
    n = 50_000
    feed = spark.range(n).select(F.col("id").alias("row_pos"), F.concat(F.lit("c"), "id").alias("category"),
                                 F.lit(1).alias("more"))
    got = profiling.first_appearance_ordinals(feed, "category", "row_pos")
    ordinal = [c for c in got.columns if c != "category"][0]
    wrong = got.where(F.col(ordinal) != F.substring("category", 2, 9).cast("long") + 1)
    assert got.count() == n and wrong.isEmpty()


def test_sales_without_a_region_are_forecast(spark):
    months = [(region, dt.date(2023, m, 1), 10.0 * m) for region in ("North", None) for m in range(1, 13)]
    got = models.seasonal_forecast(spark.createDataFrame(months, "region string, month date, sales double"), 2)
    by_region = {}
    for r in got.collect():
        by_region.setdefault(r.region, []).append((r.months_ahead, r.forecast_sales, r.history_months))
    assert sorted(by_region[None]) == sorted(by_region["North"]) and len(by_region[None]) == 2
