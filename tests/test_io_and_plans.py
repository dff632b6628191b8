"""CSV round trips, date-clustered layouts, and the physical plans Spark picks."""

import datetime as dt
import re
import tempfile

from mercato.plans import catalog, sales, shop
from mercato.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_as_a_range(spark, sf01):
    df = shop.customers_joined_between(read_table(spark, sf01, "shop_customers"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in plan
    assert "LessThan(join_date,2025-01-01)" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(sales.top_customers_by_sales(spark, sf01))
    assert "ReadSchema: struct<customer_name:string,sales:double>" in plan


def test_top_k_has_no_global_sort(spark, sf01):
    plan = _plan(sales.top_customers_by_sales(spark, sf01))
    assert "TakeOrderedAndProject" in plan


def test_no_python_functions_in_row_paths(spark, sf01):
    jobs = [catalog.catalog_total_savings, catalog.parse_final_price, sales.late_arriving_sales_lines,
            sales.repeated_sales_lines, shop.email_duplicates_ignoring_case_job,
            shop.order_total_reconciliation]
    for job in jobs:
        plan = _plan(job(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_dedup_combines_before_the_shuffle(spark, sf01):
    plan = _plan(catalog.deduplicated_catalog(catalog.listings(spark, sf01)))
    assert plan.count("Aggregate") >= 2 and "partial_min" in plan
