"""All-or-nothing batches: the distributed jobs against a plain sequential walk."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force
from mercato.plans import changes
from mercato.session import new_run_dir
from mercato.sources.tables import SCHEMAS, read_table


def _pandas(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_order_batches_match_sequential(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.batch_no: (r.accepted, r.orders_added, r.items_added)
           for r in changes.apply_staged_order_batches(spark, tables_dir).collect()}
    want, _ = brute_force.order_batches(*[_pandas(tables_dir, n) for n in (
        "batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
        "shop_customers")])
    assert got == want
    assert any(v[0] for v in got.values()) and not all(v[0] for v in got.values())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_signup_batches_match_sequential(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.batch_no: (r.accepted, r.rows_in_batch, r.failed_rows)
           for r in changes.signup_batches_insert(spark, tables_dir).collect()}
    want = brute_force.signup_batches(_pandas(tables_dir, "signups"),
                                      _pandas(tables_dir, "shop_customers"))
    assert got == want


def test_resume_in_small_commits_applies_nothing_twice(spark, odd):
    t = {n: read_table(spark, odd, n) for n in (
        "batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
        "shop_customers")}
    base = changes.ShopState(t["shop_orders"], t["shop_order_items"], t["shop_products"])
    store = new_run_dir(spark, "resume-test")
    first = changes.apply_order_batches(spark, t["batch_orders"], t["batch_items"], base,
                                        t["shop_customers"], store, max_batches=9)
    again = changes.apply_order_batches(spark, t["batch_orders"], t["batch_items"], base,
                                        t["shop_customers"], store)
    want, stock = brute_force.order_batches(*[_pandas(odd, n) for n in (
        "batch_orders", "batch_items", "shop_orders", "shop_order_items", "shop_products",
        "shop_customers")])
    for res in (first, again):
        assert {r.batch_no: (r.accepted, r.orders_added, r.items_added)
                for r in res.collect()} == want
    assert again.count() == len(want)
    products = changes.committed_table(spark, store, "shop_products", appended=False)
    assert {r.product_id: r.stock_qty for r in products.collect()} == stock
    orders = changes.committed_table(spark, store, "shop_orders")
    assert orders.count() == orders.select("order_id").distinct().count()
    before = sorted(tuple(r) for r in orders.collect())
    changes.compact_order_store(spark, store, base)
    after = changes.committed_table(spark, store, "shop_orders")
    assert len(after.inputFiles()) < len(orders.inputFiles())
    assert sorted(tuple(r) for r in after.collect()) == before
    resumed = changes.apply_order_batches(spark, t["batch_orders"], t["batch_items"], base,
                                          t["shop_customers"], store)
    assert resumed.count() == len(want)
    assert {r.product_id: r.stock_qty for r in changes.committed_table(
        spark, store, "shop_products", appended=False).collect()} == stock


def _state(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", "ann@x.example", "C", "S", dt.date(2024, 1, 1)),
         (2, "Bo", "Ng", "bo@x.example", "C", "S", dt.date(2024, 1, 2))],
        SCHEMAS["shop_customers"])
    products = spark.createDataFrame(
        [(10, "Lamp", "Home", "B", Decimal("20.00"), 5), (11, "Mug", "Home", "B",
                                                            Decimal("5.00"), None)],
        SCHEMAS["shop_products"])
    ts = dt.datetime(2024, 5, 1, 12, 0)
    orders = spark.createDataFrame([(100, 1, dt.date(2024, 5, 1), "Delivered", Decimal("20.00"),
                                     ts)], SCHEMAS["shop_orders"])
    items = spark.createDataFrame([(1000, 100, 10, 1, Decimal("20.00"), None)],
                                  SCHEMAS["shop_order_items"])
    return changes.ShopState(orders, items, products), customers


def o(batch, order_id, customer_id):
    """A staged order row."""
    return (batch, order_id, customer_id, dt.date(2025, 1, 2), "Pending", Decimal("10.00"),
            dt.datetime(2025, 1, 2, 9, 0))


def i(batch, item_id, order_id, product_id, quantity):
    """A staged order line."""
    return (batch, item_id, order_id, product_id, quantity, Decimal("10.00"), None)


def test_hand_made_batches(spark):
    state, customers = _state(spark)
    staged_orders = spark.createDataFrame([
        o(1, 101, 1),                  # commits with two lines
        o(2, 102, 9),                  # unknown customer
        o(3, 101, 2),                  # order id taken by batch 1
        o(5, 104, 2),                  # its line names an unknown product
        o(7, 107, None),               # NULL customer passes
        o(8, 108, 1), o(8, 108, 1),    # order id twice in the batch
        o(9, 102, 2),                  # 102 is free again: batch 2 was rejected
    ], SCHEMAS["batch_orders"])
    staged_items = spark.createDataFrame([
        i(1, 1001, 101, 10, 2), i(1, 1002, 101, 11, 1),
        i(4, 1003, 104, 10, 1),        # order of a later batch: not in the state yet
        i(5, 1004, 104, 99, 1),
        i(6, 1005, 101, 10, 1),        # order added by batch 1
        i(7, 1006, None, None, 1),
        i(9, 1000, 102, 10, 1),        # item id already in the table
    ], SCHEMAS["batch_items"])
    store = new_run_dir(spark, "hand-made")
    got = {r.batch_no: (r.accepted, r.orders_added, r.items_added)
           for r in changes.apply_order_batches(spark, staged_orders, staged_items, state,
                                                customers, store).collect()}
    assert got == {1: (True, 1, 2), 2: (False, 0, 0), 3: (False, 0, 0), 4: (False, 0, 0),
                   5: (False, 0, 0), 6: (True, 0, 1), 7: (True, 1, 1), 8: (False, 0, 0),
                   9: (False, 0, 0)}
    stock = {r.product_id: r.stock_qty for r in
             changes.committed_table(spark, store, "shop_products", appended=False).collect()}
    assert stock == {10: 2, 11: None}
    latest = changes.latest_commit(spark, store)
    rules = {(r.batch_no, r.rule) for r in
             spark.read.parquet(f"{latest.path}/violations").collect()}
    assert {(2, "customer_missing"), (3, "order_id_taken"), (4, "order_missing"),
            (5, "product_missing"), (8, "order_id_repeated"), (9, "item_id_exists")} <= rules
    assert not any(b in (1, 6, 7) for b, _ in rules)


def test_rejected_batch_leaves_tables_unchanged(spark):
    state, customers = _state(spark)
    staged_orders = spark.createDataFrame(
        [(1, 200, 1, dt.date(2025, 1, 1), "Pending", Decimal("1.00"),
          dt.datetime(2025, 1, 1))], SCHEMAS["batch_orders"])
    staged_items = spark.createDataFrame(
        [(1, 2000, 200, 10, 1, Decimal("1.00"), None),
         (1, 2001, 200, 77, 1, Decimal("1.00"), None)], SCHEMAS["batch_items"])
    store = new_run_dir(spark, "abort")
    res = changes.apply_order_batches(spark, staged_orders, staged_items, state, customers, store)
    assert [tuple(r) for r in res.collect()] == [(1, False, 0, 0)]
    assert changes.committed_table(spark, store, "shop_orders").count() == 1
    assert changes.committed_table(spark, store, "shop_order_items").count() == 1
    assert {r.stock_qty for r in changes.committed_table(
        spark, store, "shop_products", appended=False).filter(F.col("product_id") == 10)
        .collect()} == {5}


def test_signup_rules(spark):
    _, customers = _state(spark)
    # Made-up sign-ups for the test.
    rows = [(1, 3, "Cy", "Oh", "cy@x.example", "C", "S", None),
            (2, 4, "Di", "Ma", "ann@x.example", "C", "S", None),     # email taken
            (3, 5, "Ed", "Li", "cy@x.example", "C", "S", None),      # taken by batch 1
            (4, 6, "Fa", "Wu", "x" * 101 + "@x.example", "C", "S", None),
            (5, 7, "Gi", "Yu", None, "C", "S", None),
            (6, 7, "Ha", "Yu", "ha@x.example", "C", "S", None),
            (6, 7, "Io", "Yu", "io@x.example", "C", "S", None),      # id twice in batch
            (7, 4, "Jo", "Ma", "jo@x.example", "C", "S", None)]      # 4 free: batch 2 rejected
    signups = spark.createDataFrame(rows, SCHEMAS["signups"])
    store = new_run_dir(spark, "signups")
    got = {r.batch_no: (r.accepted, r.rows_in_batch, r.failed_rows)
           for r in changes.insert_signups(spark, signups, customers, store).collect()}
    assert got == {1: (True, 1, 0), 2: (False, 1, 1), 3: (False, 1, 1), 4: (False, 1, 1),
                   5: (False, 1, 1), 6: (False, 2, 2), 7: (True, 1, 0)}
    table = changes.committed_table(spark, store, "shop_customers")
    assert sorted(r.customer_id for r in table.collect()) == [1, 2, 3, 4]
