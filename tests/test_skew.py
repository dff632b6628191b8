"""Hot keys: one customer, product or repeated content holding a third of the rows.

The results must stay whole and exact, and joins against the hot side must be
ones that adaptive execution can split.
"""

import contextlib
import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import constraints
from mercato.plans import sales, shop
from mercato.sources.tables import SCHEMAS

# Broadcast off and tiny skew thresholds, so that the small test tables are
# planned the way large ones would be.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def hot_shop(spark):
    customers = spark.createDataFrame(
        [(i, f"F{i}", f"L{i}", f"u{i}@x.example", "C", "S", dt.date(2024, 1, 1))
         for i in range(1, 51)], SCHEMAS["shop_customers"])
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            cid = 7                      # the busy customer: a third of all orders
        elif i % 97 == 0:
            cid = None
        elif i % 89 == 0:
            cid = 999                    # no such customer
        else:
            cid = 1 + i % 40             # customers 41-50 never order
        rows.append((i, cid, dt.date(2024, 1, 1), "Delivered", Decimal("1.00"),
                     dt.datetime(2024, 1, 1)))
    orders = spark.createDataFrame(rows, SCHEMAS["shop_orders"]).repartition(8)
    return customers, orders, rows


def test_left_join_with_busy_customer(spark, hot_shop):
    customers, orders, rows = hot_shop
    with skew_settings(spark):
        df = shop.customers_with_orders(customers, orders)
        plan = _final_plan(df)
        got = Counter((r.customer_id, r.order_id is None) for r in df.collect())
    assert "SortMergeJoin(skew=true)" in plan
    per_customer = Counter(r[1] for r in rows if r[1] is not None and r[1] <= 50)
    want = Counter({(c, False): n for c, n in per_customer.items()})
    want.update({(c, True): 1 for c in range(1, 51) if c not in per_customer})
    assert got == want


def test_full_join_with_busy_customer(spark, hot_shop):
    customers, orders, rows = hot_shop
    with skew_settings(spark):
        df = shop.customers_orders_audit(customers, orders)
        plan = _final_plan(df)
        got = sorted((r.customer_id or 0, r.order_id if r.order_id is not None else -1,
                      r.order_customer_id or 0) for r in df.collect())
    assert "FullOuter" not in plan
    want = [(c if c is not None and c <= 50 else 0, i, c or 0) for i, c, *_ in rows]
    want += [(c, -1, 0) for c in range(41, 51)]
    assert got == sorted(want)


def test_repeated_content_holding_a_third(spark):
    schema = SCHEMAS["retail_lines"]
    base = dict.fromkeys(schema.fieldNames())
    rows = []
    for i in range(1, 3001):
        r = dict(base, row_id=i, order_id=f"O{i % 7 if i % 3 == 0 else i}",
                 sales=10.0 if i % 3 == 0 else float(i))
        rows.append(tuple(r[n] for n in schema.fieldNames()))
    lines = spark.createDataFrame(rows, schema).repartition(8)
    with skew_settings(spark):
        got = {r.row_id: r.first_row_id for r in sales.repeated_lines(lines).collect()}
    firsts, want = {}, {}
    for r in rows:
        firsts.setdefault(r[1:], r[0])
        if firsts[r[1:]] != r[0]:
            want[r[0]] = firsts[r[1:]]
    assert got == want and len(got) > 900


def test_occurrences_of_hot_key(spark):
    df = spark.createDataFrame([(i, -100 if i % 3 == 0 else i) for i in range(3000)]
                               + [(-1, None)], "id long, k long").repartition(8)
    with skew_settings(spark):
        counted = {r.id: r.occurrences for r in constraints.with_occurrences(df, ["k"]).collect()}
    assert counted[0] == 1000 and counted[1] == 1 and counted[-1] == 1
    assert sum(1 for v in counted.values() if v == 1000) == 1000


def test_email_shared_by_a_third_is_split(spark):
    rows = [(i, "Hot@x.example" if i % 3 == 0 else f"u{i}@x.example") for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id long, email string").repartition(8)
    with skew_settings(spark):
        for repeated in (constraints.repeated_rows(df, ["email"]), shop.email_duplicates_ignoring_case(df)):
            assert "SortMergeJoin(skew=true)" in _final_plan(repeated)
            assert {r.occurrences for r in repeated.collect()} == {2000} and repeated.count() == 2000


def test_top_customers_with_hot_name(spark):
    schema = SCHEMAS["retail_lines"]
    names = ["Busy" if i % 3 == 0 else f"N{i % 30}" for i in range(3000)]
    lines = spark.createDataFrame(
        [tuple({"row_id": i, "customer_name": n, "sales": 1.0}.get(f) for f in
               schema.fieldNames()) for i, n in enumerate(names)], schema).repartition(8)
    top = sales.top_customers(lines, 3).orderBy("rank").collect()
    assert [(r.customer_name, r.total_sales, r.rank) for r in top][0] == ("Busy", 1000.0, 1)
    assert lines.agg(F.count(F.lit(1))).first()[0] == 3000
