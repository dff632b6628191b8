"""Hand-made rows for the rules that the generated tables may not exercise."""

import datetime as dt
import math

import pytest
from mercato.operators import profiling
from mercato.plans import catalog, sales, shop
from mercato.sources.tables import SCHEMAS


def listing_rows(spark, rows):
    """Feed rows from dicts; missing columns are NULL."""
    names = [f.name for f in SCHEMAS["listings"].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 SCHEMAS["listings"])


def test_half_even_repair_and_still_inconsistent(spark):
    rows = [dict(row_pos=1, product_id="a", initial_price=25.0, discount=50.0, final_price="25"),
            dict(row_pos=2, product_id="b", initial_price=27.0, discount=50.0, final_price="27"),
            dict(row_pos=3, product_id="c", initial_price=10.0, discount=1.0, final_price="10"),
            dict(row_pos=4, product_id="d", initial_price=100.0, discount=0.0, final_price="120")]
    got = {r.product_id: (r.final_price, r.repaired_price, r.still_inconsistent)
           for r in catalog.inconsistent_prices(listing_rows(spark, rows)).collect()}
    assert got == {"a": (25, 12, False), "b": (27, 14, False), "c": (10, 10, True)}
    cleaned = {r.product_id: r.final_price
               for r in catalog.clean_catalog(listing_rows(spark, rows)).collect()}
    # Only flagged rows change; the zero-discount row keeps its price.
    assert cleaned == {"a": 12, "b": 14, "c": 10, "d": 120}


def test_describe_numeric_small_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)],
                               "x double, y double")
    got = {r.column_name: r for r in profiling.describe_numeric(df, ["x", "y"]).collect()}
    assert got["x"].n_values == 4 and got["x"].p25 == 1.75 and got["x"].max == 4.0
    assert math.isclose(got["x"].std, 1.2909944487358056)
    assert got["y"].n_values == 0 and got["y"].mean is None and got["y"].p50 is None


def test_ordinals_and_picks(spark):
    rows = [dict(row_pos=i, product_id=str(i), category=c)
            for i, c in enumerate(["b", "a", "b", None, "c"])]
    df = listing_rows(spark, rows)
    got = {r.ordinal: r.category for r in catalog.category_ordinals(df).collect()}
    assert got == {1: "b", 2: "a", 3: None, 4: "c"}
    picked = sorted(r.row_pos for r in catalog.by_category_ordinals(df, "1 3 9 x 2.5").collect())
    assert picked == [0, 2, 3]
    assert catalog.by_category_ordinals(df, "zero none").count() == 0


def test_nan_is_missing(spark):
    rows = [dict(row_pos=1, rating=float("nan"), discount=float("nan")),
            dict(row_pos=2, rating=4.5, discount=None), dict(row_pos=3, rating=None)]
    df = listing_rows(spark, rows)
    assert [r.row_pos for r in catalog.high_rated(df).collect()] == [2]
    info = {r.column_name: r.non_missing for r in profiling.column_info(df).collect()}
    assert info["rating"] == 1 and info["discount"] == 0 and info["row_pos"] == 3
    assert profiling.total_missing(df).first()[0] == 3 * 13 - 3 - 1


def test_status_split_excludes_null(spark):
    df = spark.createDataFrame([("Delivered",), ("Pending",), (None,), ("delivered",)],
                               "status string")
    assert shop.delivered_split(df).first().asDict() == {"delivered": 1, "not_delivered": 2}


def test_late_lines(spark):
    d = dt.date
    df = spark.createDataFrame([(1, d(2024, 3, 1)), (2, d(2024, 1, 1)), (3, None),
                                (4, d(2024, 1, 31)), (5, d(2024, 4, 1))],
                               "row_id long, order_date date")
    got = [(r.row_id, r.days_late) for r in sales.late_lines(df).orderBy("row_id").collect()]
    assert got == [(2, 60)]


def test_email_normal_form(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "A@x.example"), (2, " a@x.example "), (3, "b@x.example"),
                                (4, None), (5, " "), (6, "")], "customer_id long, email string")
    got = sorted((r.customer_id, r.occurrences)
                 for r in shop.email_duplicates_ignoring_case(df).collect())
    assert got == [(1, 2), (2, 2)]
