"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

Once every row has arrived, a stream's result equals a batch query over the
whole table; these state that query.
"""

STREAM_MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count, sum(sales) AS total_sales
FROM retail_lines GROUP BY ALL"""

STREAM_DAILY_ORDER_INTAKE_SQL = """
SELECT order_date, count(*) AS order_rows, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM batch_orders GROUP BY order_date"""

STREAM_LISTINGS_FIRST_SEEN_SQL = """
SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1"""

ORDERS_INCREMENTAL_SYNC_SQL = """
SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""
