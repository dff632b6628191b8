"""Reference SQL (DuckDB dialect) stating what the integrity jobs return."""

_PK = """
SELECT '{t}' AS table_name, 'pk_{t}' AS rule, 'primary_key' AS kind, {k} AS row_key
FROM (SELECT {k}, count(*) OVER (PARTITION BY {k}) AS n FROM {t})
WHERE {k} IS NULL OR n > 1"""

SHOP_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join([
    _PK.format(t="shop_customers", k="customer_id"),
    _PK.format(t="shop_products", k="product_id"),
    _PK.format(t="shop_orders", k="order_id"),
    _PK.format(t="shop_order_items", k="item_id"),
    """SELECT 'shop_customers', 'nn_customers_email', 'not_null', customer_id
       FROM shop_customers WHERE email IS NULL""",
    """SELECT 'shop_customers', 'uq_customers_email', 'unique', customer_id
       FROM (SELECT customer_id, email, count(*) OVER (PARTITION BY email) AS n
             FROM shop_customers WHERE email IS NOT NULL) WHERE n > 1""",
    """SELECT 'shop_customers', 'len_customers_email', 'length', customer_id
       FROM shop_customers WHERE length(email) > 100""",
    """SELECT 'shop_products', 'chk_products_unit_price', 'check', product_id
       FROM shop_products WHERE unit_price <= 0""",
    """SELECT 'shop_orders', 'fk_orders_customer', 'foreign_key', order_id FROM shop_orders o
       WHERE customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)""",
    """SELECT 'shop_order_items', 'fk_order_items_order', 'foreign_key', item_id
       FROM shop_order_items i WHERE order_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)""",
    """SELECT 'shop_order_items', 'fk_order_items_product', 'foreign_key', item_id
       FROM shop_order_items i WHERE product_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)""",
])

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key
FROM shop_customers WHERE customer_id IS NULL
UNION ALL SELECT 'shop_customers', 'email', customer_id FROM shop_customers WHERE email IS NULL
UNION ALL SELECT 'shop_products', 'product_id', product_id FROM shop_products
          WHERE product_id IS NULL
UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders WHERE order_id IS NULL
UNION ALL SELECT 'shop_order_items', 'item_id', item_id FROM shop_order_items
          WHERE item_id IS NULL"""

_PK_OCC = """
SELECT '{t}' AS table_name, {k} AS row_key, n AS occurrences
FROM (SELECT {k}, count(*) OVER (PARTITION BY {k}) AS n FROM {t})
WHERE {k} IS NULL OR n > 1"""

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _PK_OCC.format(t=t, k=k) for t, k in [
        ("shop_customers", "customer_id"), ("shop_products", "product_id"),
        ("shop_orders", "order_id"), ("shop_order_items", "item_id")])

EMAIL_UNIQUE_VIOLATIONS_SQL = """
SELECT customer_id, email, occurrences FROM (
  SELECT customer_id, email, count(*) OVER (PARTITION BY email) AS occurrences
  FROM shop_customers WHERE email IS NOT NULL)
WHERE occurrences > 1"""

PRICE_CHECK_VIOLATIONS_SQL = """
SELECT product_id, unit_price FROM shop_products WHERE unit_price <= 0"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'shop_orders' AS table_name, 'fk_orders_customer' AS rule, order_id AS row_key,
       customer_id AS missing_key
FROM shop_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'shop_order_items', 'fk_order_items_order', item_id, order_id FROM shop_order_items i
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'shop_order_items', 'fk_order_items_product', item_id, product_id FROM shop_order_items i
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)"""

ORPHAN_CASCADE_CLEANUP_SQL = """
WITH gone_orders AS (
  SELECT order_id FROM shop_orders o WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)),
kept_orders AS (
  SELECT order_id FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM gone_orders))
SELECT 'shop_orders' AS table_name, order_id AS row_key, 'missing_customer' AS reason
FROM gone_orders
UNION ALL
SELECT 'shop_order_items', item_id,
       CASE WHEN order_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM kept_orders k WHERE k.order_id = i.order_id)
            THEN 'missing_order' ELSE 'missing_product' END
FROM shop_order_items i
WHERE (order_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM kept_orders k WHERE k.order_id = i.order_id))
   OR (product_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))"""

STAGED_LOAD_PREVIEW_SQL = """
WITH customers AS (
  SELECT customer_id, email, 0 AS staged FROM shop_customers
  UNION ALL SELECT customer_id, email, 1 FROM signups),
orders AS (
  SELECT order_id, customer_id, 0 AS staged FROM shop_orders
  UNION ALL SELECT order_id, customer_id, 1 FROM batch_orders),
items AS (
  SELECT item_id, order_id, product_id, 0 AS staged FROM shop_order_items
  UNION ALL SELECT item_id, order_id, product_id, 1 FROM batch_items),
keys AS (
  SELECT 'shop_customers' AS t, 'pk_shop_customers' AS r, 'primary_key' AS k, customer_id::VARCHAR AS v, staged FROM customers
  UNION ALL SELECT 'shop_orders', 'pk_shop_orders', 'primary_key', order_id::VARCHAR, staged FROM orders
  UNION ALL SELECT 'shop_order_items', 'pk_shop_order_items', 'primary_key', item_id::VARCHAR, staged FROM items
  UNION ALL SELECT 'shop_customers', 'uq_customers_email', 'unique', email, staged FROM customers WHERE email IS NOT NULL),
repeats AS (
  SELECT t, r, k, v, count(*) FILTER (staged = 0) AS b, count(*) AS a FROM keys GROUP BY ALL),
refs AS (
  SELECT 'shop_orders' AS t, 'fk_orders_customer' AS r, customer_id AS v, staged,
         customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS was,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS known FROM orders
  UNION ALL
  SELECT 'shop_order_items', 'fk_order_items_order', order_id, staged,
         order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL),
         order_id IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL) FROM items
  UNION ALL
  SELECT 'shop_order_items', 'fk_order_items_product', product_id, staged,
         product_id IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL),
         product_id IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) FROM items),
alone AS (
  SELECT 'nn_customers_email' AS r, 'not_null' AS k, customer_id, staged FROM customers WHERE email IS NULL
  UNION ALL SELECT 'len_customers_email', 'length', customer_id, staged FROM customers WHERE length(email) > 100),
found AS (
  SELECT t, r, k, v, CASE WHEN b > 1 OR (v IS NULL AND k = 'primary_key') THEN b ELSE 0 END AS rows_before,
         CASE WHEN a > 1 OR (v IS NULL AND k = 'primary_key') THEN a ELSE 0 END AS rows_after FROM repeats
  UNION ALL
  SELECT t, r, 'foreign_key', v::VARCHAR, count(*) FILTER (staged = 0 AND NOT was), count(*) FILTER (NOT known)
  FROM refs WHERE v IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'shop_customers', r, k, customer_id::VARCHAR, count(*) FILTER (staged = 0), count(*) FROM alone GROUP BY ALL)
SELECT t AS table_name, r AS rule, k AS kind, v AS value, rows_before, rows_after
FROM found WHERE rows_before <> rows_after
"""
