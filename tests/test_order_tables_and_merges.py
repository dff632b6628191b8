"""Tables that the splitting and merging jobs write beside their result."""

import datetime as dt

from mercato.plans import merging, sales_tables
from mercato.sources.tables import SCHEMAS


def _frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_split_fills_gaps_and_lists_disputes(spark, tmp_path):
    lines = _frame(spark, "retail_lines", [
        {"row_id": 3, "order_id": "A", "customer_id": "c", "segment": "Home", "city": "Pune"},
        {"row_id": 1, "order_id": "A", "customer_id": "c", "customer_name": "Ada", "product_id": "p"},
        {"row_id": 2, "order_id": "A", "city": "Agra", "product_id": "p", "category": "Toys"},
        {"row_id": 4, "order_id": None, "product_id": None},
        {"row_id": 5, "order_id": "B", "customer_id": "c", "customer_name": "ada"}])
    orders = {r.order_id: r for r in sales_tables.split_sales(lines, str(tmp_path)).collect()}
    assert (orders["A"].city, orders["A"].customer_id, orders["A"].line_count, orders["A"].conflicts) == ("Agra", "c", 3, 1)
    assert (orders["B"].city, orders["B"].line_count, orders["B"].conflicts) == (None, 1, 0) and len(orders) == 2

    def written(table):
        return {tuple(r) for r in spark.read.parquet(f"{tmp_path}/{table}").collect()}

    assert written("customers") == {("c", "Ada", "Home")}
    assert written("products") == {("p", "Toys", None, None)}
    assert len(written("lines")) == 5
    assert written("disputed_values") == {
        ("orders", "A", "city", "Agra", 1), ("orders", "A", "city", "Pune", 1),
        ("customers", "c", "customer_name", "Ada", 1), ("customers", "c", "customer_name", "ada", 1)}


def test_merge_moves_orders_and_changes_nothing_when_repeated(spark, tmp_path):
    # The addresses are made up for the test.
    customers = _frame(spark, "shop_customers", [
        {"customer_id": 1, "email": "a@x.example", "first_name": "Ann"},
        {"customer_id": 2, "email": " A@X.example", "first_name": "Anna", "state": "Goa"},
        {"customer_id": 3, "email": "a@x.example ", "state": "Kerala", "city": "Kochi"},
        {"customer_id": 4, "email": " "}, {"customer_id": 5, "email": ""}, {"customer_id": 6}, {"customer_id": 7}])
    at = dt.datetime(2024, 1, 1)
    orders = _frame(spark, "shop_orders", [
        {"order_id": i, "customer_id": c, "updated_at": at} for i, c in enumerate([1, 2, 2, 3, 6, 99, None])])
    result = merging.merge_accounts(customers, orders, str(tmp_path / "once"))
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 0), (2, 1, 2), (3, 1, 1), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 0)]
    merged, moved = (spark.read.parquet(f"{tmp_path}/once/{t}") for t in ("shop_customers", "shop_orders"))
    assert merged.columns == customers.columns and moved.columns == orders.columns
    kept = {r.customer_id: r for r in merged.collect()}
    assert set(kept) == {1, 4, 5, 6, 7}
    assert (kept[1].email, kept[1].first_name, kept[1].state, kept[1].city) == ("a@x.example", "Ann", "Goa", "Kochi")
    assert [r.customer_id for r in moved.orderBy("order_id").collect()] == [1, 1, 1, 1, 6, 99, None]

    merging.merge_accounts(merged, moved, str(tmp_path / "twice"))
    for table, before in (("shop_customers", merged), ("shop_orders", moved)):
        again = spark.read.parquet(f"{tmp_path}/twice/{table}")
        assert sorted(map(str, again.collect())) == sorted(map(str, before.collect()))
