"""Estimates stay within their error bounds; models beat trivial baselines."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from mercato.plans import catalog, models, sales
from mercato.sources.tables import read_table


def test_approx_key_cardinality_within_five_percent(spark, sf01):
    got = sales.approx_key_cardinality(spark, sf01).first().asDict()
    exact = duckdb.sql(f"""
        SELECT count(*), count(DISTINCT order_id), count(DISTINCT customer_id),
               count(DISTINCT product_id), count(DISTINCT row_id)
        FROM '{sf01}/retail_lines.parquet'""").fetchall()[0]
    assert got["row_count"] == exact[0]
    for name, want in zip(["approx_order_ids", "approx_customer_ids", "approx_product_ids",
                           "approx_row_ids"], exact[1:]):
        assert abs(got[name] - want) <= 0.05 * want, name


def test_approx_monthly_customers_within_bounds(spark, odd):
    got = {(r.order_year, r.order_month): (r.line_count, r.approx_customers)
           for r in sales.approx_distinct_customers_monthly(spark, odd).collect()}
    exact = duckdb.sql(f"""
        SELECT year(order_date), month(order_date), count(*), count(DISTINCT customer_id)
        FROM '{odd}/retail_lines.parquet' GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for y, m, lines, customers in exact:
        g_lines, g_customers = got[(y, m)]
        assert g_lines == lines
        bound = 1 if customers < 20 else 0.05 * customers
        assert abs(g_customers - customers) <= bound


def test_approx_quartiles_rank_error(spark, sf01):
    got = catalog.listing_price_quartiles(catalog.listings(spark, sf01)).first().asDict()
    values = sorted(v for (v,) in duckdb.sql(
        f"SELECT initial_price FROM '{sf01}/listings.parquet' WHERE initial_price IS NOT NULL"
        " AND NOT isnan(initial_price)").fetchall())
    n = len(values)
    assert got["n"] == n
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert got[name] in values
        lo = values.index(got[name])
        hi = n - 1 - values[::-1].index(got[name])
        assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n, name


def test_loss_classifier_beats_majority_class(spark, sf01):
    lines = read_table(spark, sf01, "retail_lines")
    model = models.train_loss_model(lines)
    scored = models.score_lines(model, lines)
    report = models.accuracy(scored).first()
    majority = max(report.loss_rate, 1 - report.loss_rate)
    assert report.accuracy > majority + 0.05
    probs = scored.agg(F.min("loss_probability"), F.max("loss_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scored.filter(F.col("predicted_loss") != (F.col("loss_probability") >= 0.5)).count() == 0
    assert scored.count() == lines.filter(F.col("order_date") >= dt.date(2024, 1, 1)).count()


def test_seasonal_forecast_backtest(spark, sf01):
    lines = read_table(spark, sf01, "retail_lines")
    monthly = models.monthly_region_sales(lines)
    history = monthly.filter(F.col("month") < dt.date(2024, 7, 1))
    forecast = models.seasonal_forecast(history, horizon=6)
    actual = monthly.filter(F.col("month") >= dt.date(2024, 7, 1)).select(
        "region", F.year("month").alias("forecast_year"),
        F.month("month").alias("forecast_month"), F.col("sales").alias("actual"))
    joined = forecast.join(actual, ["region", "forecast_year", "forecast_month"])
    assert joined.count() == forecast.count() == 6 * monthly.select("region").distinct().count()
    ape = joined.select((F.abs(F.col("forecast_sales") - F.col("actual")) / F.col("actual"))
                        .alias("ape")).agg(F.avg("ape")).first()[0]
    # A flat forecast at the last twelve months' mean is the baseline to beat.
    flat = history.filter(F.col("month") >= dt.date(2023, 7, 1)).groupBy("region").agg(
        F.avg("sales").alias("flat"))
    flat_ape = joined.join(flat, "region").select(
        (F.abs(F.col("flat") - F.col("actual")) / F.col("actual")).alias("ape")
    ).agg(F.avg("ape")).first()[0]
    assert ape < flat_ape
