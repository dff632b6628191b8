"""A stale copy is repaired from few key ranges; corrected lines count once, in any order and after restarts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.streaming import corrections, repair, sync


def test_repair_fetches_only_ranges_that_differ(spark, sf01):
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    store = new_run_dir(spark, "repair_test")
    sync.sync_once(spark, orders, store)
    source = (orders.where("order_id NOT IN (1001007, 1004200)")
              .withColumn("total_amount", F.when(F.col("order_id") == 1001008, None).otherwise(F.col("total_amount")))
              .union(orders.limit(1).withColumn("order_id", F.lit(2_500_000).cast("long"))))
    _, fetched = repair.differing_keys(source, sync.read_copy(spark, store, orders.schema), "order_id")
    assert {r[0] for r in fetched.select(F.floor(F.col("order_id") / 1000)).distinct().collect()} == {1001, 1004, 2500}
    changes = repair.repair_copy(spark, source, store)
    assert {tuple(r) for r in changes.collect()} == {
        (1001007, "delete"), (1004200, "delete"), (1001008, "update"), (2_500_000, "insert")}
    copy = sync.read_copy(spark, store, orders.schema)
    assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
    assert repair.repair_copy(spark, source, store).isEmpty()


def test_versions_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(corrections, "FOLD_AFTER", 3)
    rng = random.Random(4)
    versions = [(row, v, rng.choice([None, dt.date(2024, rng.randint(1, 12), 3)]), rng.choice([None, 0.1, 19.99, 1e6]),
                 rng.random() < 0.2) for row in range(80) for v in range(1, rng.randint(2, 5))]
    newest = {v[0]: v for v in versions}
    months = {}
    for _, _, day, sales, withdrawn in newest.values():
        if not withdrawn:
            months.setdefault((day.year, day.month) if day else (None, None), []).append(sales)
    sent = versions + versions[::3]
    rng.shuffle(sent)
    store = new_run_dir(spark, "corrections_test")
    for increment in range(5):
        part = spark.createDataFrame(sent[increment::5], corrections.LINE_VERSIONS)
        corrections.apply_versions(part, store, increment + 1)
        corrections.apply_versions(part, store, increment + 1)  # sent again after a restart
    got = {(r.order_year, r.order_month): (r.line_count, r.total_sales)
           for r in corrections.corrected_monthly_sales(spark, store).collect()}
    assert set(got) == set(months)
    for month, sales in months.items():
        known = [s for s in sales if s is not None]
        assert got[month] == (len(sales), round(sum(known), 2) if known else None)
