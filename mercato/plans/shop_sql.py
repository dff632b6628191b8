"""Reference SQL (DuckDB dialect) stating what the shop jobs return."""

SHOP_CUSTOMERS_SCAN_SQL = "SELECT * FROM shop_customers"

CUSTOMER_NAMES_CITIES_SQL = "SELECT first_name, last_name, city FROM shop_customers"

DISTINCT_PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"

CATEGORY_PRICE_PRODUCTS_SQL = """
SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"""

CUSTOMERS_JOINED_YEAR_STATE_SQL = """
WITH busiest AS (
  SELECT state FROM shop_customers WHERE state IS NOT NULL GROUP BY state
  ORDER BY state = 'Maharashtra' DESC, count(*) DESC, state LIMIT 1)
SELECT * FROM shop_customers
WHERE year(join_date) = 2024 AND state = (SELECT state FROM busiest)"""

CUSTOMERS_JOINED_HALF_OPEN_SQL = """
SELECT * FROM shop_customers
WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'"""

ORDERS_WINDOW_NOT_CANCELLED_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'"""

ORDERS_DATE_CLUSTERED_SQL = """
SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""

COUNT_ORDERS_SQL = "SELECT count(*) AS total_orders FROM shop_orders"

DELIVERED_REVENUE_SQL = """
SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue FROM shop_orders
WHERE status = 'Delivered'"""

CATEGORY_AVG_PRICE_SQL = """
SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price
FROM shop_products GROUP BY category"""

REVENUE_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, status NULLS LAST)
            AS INTEGER) AS rank
FROM shop_orders GROUP BY status"""

CATEGORY_PRICE_RANGE_SQL = """
SELECT category, min(unit_price) AS cheapest, max(unit_price) AS most_expensive
FROM shop_products GROUP BY category"""

CATEGORIES_AVG_PRICE_ABOVE_SQL = f"""
SELECT * FROM ({CATEGORY_AVG_PRICE_SQL}) WHERE avg_price > 2000"""

ORDERS_WITH_CUSTOMER_NAMES_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id"""

CUSTOMERS_LEFT_JOIN_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.total_amount
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id"""

ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT i.item_id, i.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_order_items i
JOIN shop_products p ON i.product_id = p.product_id
WHERE i.order_id IN (SELECT order_id FROM shop_orders)"""

ORDERS_RIGHT_JOIN_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, c.first_name, c.last_name
FROM shop_customers c RIGHT JOIN shop_orders o ON o.customer_id = c.customer_id"""

CUSTOMERS_FULL_JOIN_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, o.order_id, o.customer_id AS order_customer_id
FROM shop_customers c FULL JOIN shop_orders o ON o.customer_id = c.customer_id"""

PRODUCT_FIXED_PRICE_TIERS_SQL = """
SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM shop_products"""

DELIVERED_SPLIT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Delivered') AS not_delivered
FROM shop_orders"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, count(o.order_id) AS order_count,
       CAST(coalesce(sum(o.total_amount) FILTER (WHERE o.status = 'Delivered'), 0)
            AS DECIMAL(20,2)) AS delivered_revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id"""

# 100 times a line's amount, exactly: quantity * unit_price * (100 - discount%).
_LINE_AMOUNT_100 = ("CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price"
                    " * (100 - coalesce(i.discount_pct, 0))")

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH counted AS (
  SELECT i.* FROM shop_order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Delivered')),
per_product AS (
  SELECT product_id, sum(quantity) AS units, sum({_LINE_AMOUNT_100}) AS amount100
  FROM counted i GROUP BY product_id)
SELECT p.product_id, p.product_name, CAST(coalesce(pp.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(round(pp.amount100 * 0.01, 2), 0) AS DECIMAL(20,2)) AS revenue
FROM shop_products p LEFT JOIN per_product pp ON p.product_id = pp.product_id"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH per_order AS (
  SELECT order_id, CAST(round(sum({_LINE_AMOUNT_100}) * 0.01, 2) AS DECIMAL(20,2)) AS lines_total
  FROM shop_order_items i GROUP BY order_id)
SELECT o.order_id, o.total_amount, p.lines_total,
       CAST(o.total_amount - p.lines_total AS DECIMAL(20,2)) AS difference,
       o.total_amount - p.lines_total = 0 AS matches
FROM shop_orders o JOIN per_order p ON o.order_id = p.order_id"""

STOCK_SHORTFALL_REPORT_SQL = """
WITH pending AS (
  SELECT product_id, sum(quantity) AS pending_qty FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Pending')
  GROUP BY product_id)
SELECT p.product_id, p.stock_qty, CAST(q.pending_qty AS BIGINT) AS pending_qty,
       CAST(q.pending_qty - p.stock_qty AS BIGINT) AS shortfall
FROM shop_products p JOIN pending q ON p.product_id = q.product_id
WHERE q.pending_qty > 0 AND (p.stock_qty IS NULL OR p.stock_qty < q.pending_qty)"""

EMAIL_DUPLICATES_IGNORING_CASE_SQL = """
WITH keyed AS (
  SELECT customer_id, email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key
  FROM shop_customers WHERE email IS NOT NULL),
counts AS (SELECT email_key, count(*) AS occurrences FROM keyed WHERE email_key <> ''
           GROUP BY email_key HAVING count(*) > 1)
SELECT k.customer_id, k.email, k.email_key, c.occurrences
FROM keyed k JOIN counts c ON k.email_key = c.email_key"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH keyed AS (
  SELECT customer_id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_key
  FROM shop_customers),
kept AS (SELECT customer_id, CASE WHEN email_key IS NULL THEN customer_id
                                  ELSE min(customer_id) OVER (PARTITION BY email_key) END AS kept_id
         FROM keyed),
placed AS (SELECT customer_id, count(*) AS orders FROM shop_orders GROUP BY customer_id)
SELECT k.customer_id, kept_id,
       CASE WHEN k.customer_id <> kept_id THEN coalesce(orders, 0) ELSE 0 END AS orders_moved
FROM kept k LEFT JOIN placed p ON k.customer_id = p.customer_id"""


def _variants(name: str, table: str, col: str) -> str:
    return f"""
SELECT '{name}' AS column_name, raw_value, normal_form, row_count, variants FROM (
  SELECT raw_value, normal_form, row_count,
         count(*) OVER (PARTITION BY normal_form) AS variants
  FROM (SELECT {col} AS raw_value,
               lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) AS normal_form,
               count(*) AS row_count
        FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}))
WHERE variants >= 2"""


TEXT_VARIANT_GROUPS_SQL = "\nUNION ALL\n".join([
    _variants("listings.category", "listings", "category"),
    _variants("shop_products.category", "shop_products", "category"),
    _variants("shop_customers.state", "shop_customers", "state"),
    _variants("shop_orders.status", "shop_orders", "status"),
])

SHOP_SALES_TABLE_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id
           FROM shop_orders GROUP BY order_id),
c AS (SELECT customer_id, min(CASE WHEN first_name IS NULL THEN last_name WHEN last_name IS NULL THEN first_name
                                   ELSE first_name || ' ' || last_name END) AS customer_name,
             min(city) AS city, min(state) AS state FROM shop_customers GROUP BY customer_id),
p AS (SELECT product_id, min(category) AS category, min(product_name) AS product_name
      FROM shop_products GROUP BY product_id)
SELECT i.item_id AS row_id, i.order_id::VARCHAR AS order_id, o.order_date, o.customer_id::VARCHAR AS customer_id,
       c.customer_name, c.city, c.state, i.product_id::VARCHAR AS product_id, p.category, p.product_name,
       round((i.quantity * i.unit_price * (100 - coalesce(discount_pct, 0)))::DECIMAL(30, 4) * 0.01, 2)::DOUBLE AS sales, i.quantity,
       coalesce(discount_pct, 0)::DOUBLE / 100 AS discount
FROM shop_order_items i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN p ON i.product_id = p.product_id"""

_PRICE_HISTORY = """
WITH lines AS (
  SELECT i.item_id, i.product_id, o.order_date, i.unit_price
  FROM shop_order_items i JOIN (SELECT order_id, min(order_date) AS order_date FROM shop_orders
                                WHERE order_date IS NOT NULL GROUP BY order_id) o ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL AND i.unit_price IS NOT NULL),
days AS (
  SELECT product_id, order_date, unit_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, order_date ORDER BY n DESC, unit_price) AS place
    FROM (SELECT product_id, order_date, unit_price, count(*) AS n FROM lines GROUP BY ALL)) WHERE place = 1),
changes AS (
  SELECT * FROM (SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date) AS before FROM days)
  WHERE before IS DISTINCT FROM unit_price),
periods AS (
  SELECT product_id, order_date AS valid_from, unit_price,
         (lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) - INTERVAL 1 DAY)::DATE AS valid_to
  FROM changes)"""

PRODUCT_PRICE_HISTORY_SQL = f"""{_PRICE_HISTORY}
SELECT p.product_id, p.valid_from, p.valid_to, p.unit_price, count(*) AS line_count,
       count(*) FILTER (WHERE l.unit_price <> p.unit_price) AS off_price_lines
FROM periods p JOIN lines l ON l.product_id = p.product_id AND l.order_date >= p.valid_from
                            AND (p.valid_to IS NULL OR l.order_date <= p.valid_to)
GROUP BY ALL"""

OFF_PRICE_LINES_SQL = f"""{_PRICE_HISTORY}
SELECT i.item_id, i.order_id, l.product_id, l.order_date, l.unit_price, p.unit_price AS price_in_force,
       l.unit_price - p.unit_price AS difference
FROM periods p JOIN lines l ON l.product_id = p.product_id AND l.order_date >= p.valid_from
                            AND (p.valid_to IS NULL OR l.order_date <= p.valid_to)
JOIN shop_order_items i ON i.item_id = l.item_id
WHERE l.unit_price <> p.unit_price"""

LATEST_ORDER_CONTEXT_SQL = """
WITH latest AS (
  SELECT order_date AS latest_date, customer_id AS latest_customer FROM shop_orders
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
  ORDER BY order_date DESC, order_id DESC NULLS LAST, customer_id DESC LIMIT 1)
SELECT 'latest_days' AS lookup, o.* FROM shop_orders o, latest
WHERE order_date BETWEEN latest_date - 6 AND latest_date
UNION ALL
SELECT 'customer' AS lookup, o.* FROM shop_orders o, latest WHERE customer_id = latest_customer
"""
