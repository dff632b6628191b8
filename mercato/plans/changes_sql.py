"""Reference SQL (DuckDB dialect) for the change jobs whose result SQL can state.

The batch jobs decide batches one after another against a changing state, so
they are checked against a plain sequential implementation instead.
"""

STOCK_DECREMENT_UPDATE_SQL = """
SELECT p.product_id, CAST(p.stock_qty - coalesce(u.used, 0) AS INTEGER) AS stock_qty
FROM shop_products p
LEFT JOIN (SELECT product_id, sum(quantity) AS used FROM batch_items
           WHERE product_id IS NOT NULL GROUP BY product_id) u
  ON p.product_id = u.product_id"""
