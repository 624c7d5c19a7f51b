"""Reference SQL of the queries over past orders, for checking the Spark plans in DuckDB."""

from mercado.plans import changes_sql

ORDER_HISTORY = """
WITH log AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1
),
numbered AS (
  SELECT *, row_number() OVER w AS version, lead(changed_at) OVER w AS valid_to
  FROM log WINDOW w AS (PARTITION BY order_id ORDER BY change_seq)
)
SELECT order_id, 0::BIGINT AS version, NULL::TIMESTAMP AS valid_from, f.changed_at AS valid_to,
       s.customer_id, s.product_id, s.quantity, s.discount_pct, s.order_date, s.status
FROM shop_orders s LEFT JOIN (SELECT order_id, changed_at FROM numbered WHERE version = 1) f USING (order_id)
UNION ALL
SELECT order_id, version, changed_at, valid_to, customer_id, product_id, quantity, discount_pct, order_date, status
FROM numbered WHERE op <> 'delete'
"""


def order_totals(orders: str) -> str:
    """order_id, category and total in cents of each orders_clean row over the given orders."""
    return f"""
SELECT o.order_id, p.category, coalesce(round_even((o.quantity * p.price::DOUBLE
         - o.quantity * p.price::DOUBLE * (o.discount_pct::DOUBLE / 100)) * 100, 0), 0)::BIGINT AS cents
FROM {orders} o JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON o.product_id = p.product_id
"""


REVENUE_BRIDGE = f"""
WITH before AS ({order_totals("shop_orders")}), after AS ({order_totals(f"({changes_sql.ORDER_CHANGES_MERGE})")}),
pairs AS (
  SELECT coalesce(b.category, a.category) AS category, b.cents AS b, a.cents AS a
  FROM before b FULL JOIN after a ON b.order_id = a.order_id AND b.category = a.category
)
SELECT category, coalesce(sum(b), 0)::DOUBLE / 100 AS revenue_before,
       coalesce(sum(a) FILTER (b IS NULL), 0)::DOUBLE / 100 AS added,
       coalesce(sum(b) FILTER (a IS NULL), 0)::DOUBLE / 100 AS removed,
       coalesce(sum(a - b), 0)::DOUBLE / 100 AS changed, coalesce(sum(a), 0)::DOUBLE / 100 AS revenue_after,
       count(*) FILTER (b IS NULL)::BIGINT AS orders_added, count(*) FILTER (a IS NULL)::BIGINT AS orders_removed,
       count(*) FILTER (a <> b)::BIGINT AS orders_changed
FROM pairs WHERE category IS NOT NULL GROUP BY category
"""
