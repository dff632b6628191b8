"""Reference SQL (DuckDB dialect) stating what the sales-line reports return."""

CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS line_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM retail_lines GROUP BY ALL"""

DISCOUNT_BAND_PROFITABILITY_SQL = """
SELECT discount, count(*) AS line_count, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines,
       count(*) FILTER (WHERE profit < 0) / count(*) AS loss_share
FROM retail_lines GROUP BY discount"""

REGION_CATEGORY_PROFIT_SQL = """
SELECT region, category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN sum(profit) / sum(sales) END AS margin
FROM retail_lines GROUP BY region, category"""

REPEATED_SALES_LINES_SQL = """
SELECT row_id, first_row_id FROM (
  SELECT row_id, min(row_id) OVER (
      PARTITION BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
                   segment, city, state, postal_code, region, product_id, category,
                   sub_category, product_name, sales, quantity, discount, profit) AS first_row_id
  FROM retail_lines)
WHERE row_id > first_row_id"""

CUSTOMER_NAME_NAMESAKES_SQL = """
SELECT customer_name, count(DISTINCT customer_id) AS customer_ids, count(*) AS line_count
FROM retail_lines WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1"""

LATE_ARRIVING_SALES_LINES_SQL = """
SELECT row_id, order_date, high_mark, CAST(high_mark - order_date AS INTEGER) AS days_late
FROM (SELECT row_id, order_date,
             max(order_date) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND 1 PRECEDING) AS high_mark
      FROM retail_lines)
WHERE order_date IS NOT NULL AND order_date < high_mark - INTERVAL 30 DAY"""

SALES_LOAD_CHECK_SQL = """
SELECT count(*) AS row_count, CAST(20 AS INTEGER) AS column_count,
       count(DISTINCT row_id) AS distinct_row_ids, count(DISTINCT order_id) AS distinct_order_ids,
       count(*) FILTER (WHERE row_id IS NULL) AS null_row_ids,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales
FROM retail_lines"""

SALES_KEY_FIGURES_SQL = """
WITH top AS (
  SELECT customer_name, sum(sales) AS total_sales FROM retail_lines
  WHERE customer_name IS NOT NULL GROUP BY customer_name
  ORDER BY total_sales DESC NULLS LAST, customer_name LIMIT 1)
SELECT count(*) AS line_count,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       (SELECT customer_name FROM top) AS top_customer_name,
       (SELECT total_sales FROM top) AS top_customer_sales,
       count(*) FILTER (WHERE sales > (SELECT avg(sales) FROM retail_lines) AND profit < 0)
         AS high_sales_loss_lines,
       count(*) FILTER (WHERE discount > 0.25) AS high_discount_lines,
       (SELECT count(*) FROM (SELECT order_id FROM retail_lines GROUP BY order_id
                              HAVING count(*) > 1)) AS multi_line_orders
FROM retail_lines"""

DISTINCT_PRODUCTS_REGION_CATEGORY_SQL = """
SELECT DISTINCT product_name FROM retail_lines
WHERE region = 'West' AND category = 'Technology'"""

HIGH_SALES_LOSSES_SQL = """
SELECT * FROM retail_lines
WHERE sales > (SELECT avg(sales) FROM retail_lines) AND profit < 0"""

DISTINCT_CUSTOMERS_STATE_CATEGORY_SQL = """
WITH busiest AS (
  SELECT state FROM retail_lines WHERE state IS NOT NULL GROUP BY state
  ORDER BY state = 'Florida' DESC, count(*) DESC, state LIMIT 1)
SELECT DISTINCT customer_name FROM retail_lines
WHERE state = (SELECT state FROM busiest) AND category = 'Furniture'"""

LINES_IN_DATE_RANGE_SQL = """
SELECT * FROM retail_lines WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""

HIGH_DISCOUNT_LINES_SQL = """
SELECT * FROM retail_lines WHERE discount > 0.25"""

MONTHLY_SALES_TREND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_count, sum(sales) AS total_sales,
       CAST(row_number() OVER (ORDER BY year(order_date) NULLS LAST, month(order_date) NULLS LAST)
            AS INTEGER) AS rank
FROM retail_lines GROUP BY year(order_date), month(order_date)"""

TOP_CUSTOMERS_BY_SALES_SQL = """
SELECT customer_name, sum(sales) AS total_sales,
       CAST(row_number() OVER (ORDER BY sum(sales) DESC NULLS LAST, customer_name NULLS LAST)
            AS INTEGER) AS rank
FROM retail_lines GROUP BY customer_name
ORDER BY rank LIMIT 10"""

MULTI_LINE_ORDERS_SQL = """
SELECT order_id, count(*) AS duplicate_count FROM retail_lines
GROUP BY order_id HAVING count(*) > 1"""

EXACT_KEY_CARDINALITY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT order_id) AS order_ids,
       count(DISTINCT customer_id) AS customer_ids, count(DISTINCT product_id) AS product_ids,
       count(DISTINCT row_id) AS row_ids
FROM retail_lines"""

SHIPPING_DELAY_BY_MODE_SQL = """
SELECT ship_mode, count(*) AS line_count, count(*) FILTER (WHERE ship_date IS NULL) AS unshipped_lines,
       avg(ship_date - order_date) AS avg_days_to_ship,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_days_to_ship
FROM retail_lines GROUP BY ship_mode"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM retail_lines
                 WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY a.product_id, b.product_id)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id"""

_ORDER_COLUMNS = ["order_date", "ship_date", "ship_mode", "customer_id", "city", "state", "postal_code", "region"]
_FIRST_KNOWN = ", ".join(f"arg_min({c}, row_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _ORDER_COLUMNS)
_CONFLICTS = " + ".join(f"CAST(count(DISTINCT {c}) > 1 AS INTEGER)" for c in _ORDER_COLUMNS)

SALES_TO_ORDER_TABLES_SQL = f"""
SELECT order_id, {_FIRST_KNOWN}, count(*) AS line_count, CAST({_CONFLICTS} AS INTEGER) AS conflicts
FROM retail_lines WHERE order_id IS NOT NULL GROUP BY order_id"""

HIGH_SALES_LOSS_DRIVERS_SQL = """
WITH high AS (
  SELECT *, CASE WHEN discount <= 0 THEN 'none' WHEN discount <= 0.25 THEN 'up to 25%'
                 WHEN discount IS NOT NULL THEN 'over 25%' END AS discount_band
  FROM retail_lines WHERE sales > (SELECT avg(sales) FROM retail_lines)),
overall AS (SELECT count(*) FILTER (WHERE profit < 0) / count(*) AS share FROM high)
""" + "\nUNION ALL\n".join(f"""
SELECT '{a}' AS attribute, {a} AS value, count(*) AS line_count, count(*) FILTER (WHERE profit < 0) AS loss_lines,
       count(*) FILTER (WHERE profit < 0) / count(*) AS loss_share,
       count(*) FILTER (WHERE profit < 0) / count(*) / nullif((SELECT share FROM overall), 0) AS lift,
       coalesce(sum(profit) FILTER (WHERE profit < 0), 0) AS total_loss
FROM high GROUP BY {a}""" for a in (
    "ship_mode", "segment", "region", "state", "category", "sub_category", "discount_band"))

_DESCRIPTIVE = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "city",
                "state", "postal_code", "region", "product_id", "category", "sub_category", "product_name")

SALES_COLUMN_DEPENDENCIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS determinant, '{b}' AS dependent, coalesce(sum(n), 0) AS line_count,
       count(*) FILTER (WHERE k > 1) AS split_values, coalesce(sum(n - m), 0) AS exceptions,
       coalesce(sum(n - m), 0) = 0 AS holds
FROM (SELECT {a}, sum(c) AS n, max(c) AS m, count(*) AS k
      FROM (SELECT {a}, {b}, count(*) AS c FROM retail_lines
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b})
      GROUP BY {a})""" for a in _DESCRIPTIVE for b in _DESCRIPTIVE if a != b)
