"""Reference SQL of the change-log merge, for checking the Spark plans.

DuckDB queries over ``shop_orders`` and ``order_changes`` registered as views.
The merged orders keep, per order, the change with the greatest
``change_seq`` when there is one (a delete removes the order), and the
source row otherwise.  The summaries are the relational job's summaries
computed on the merged orders.
"""

from mercado.plans import relational_sql

ORDER_CHANGES_MERGE = """
WITH latest AS (
  SELECT * FROM order_changes
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
)
SELECT order_id, customer_id, product_id, quantity, discount_pct, order_date, status
FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL
SELECT order_id, customer_id, product_id, quantity, discount_pct, order_date, status
FROM latest WHERE op <> 'delete'
"""

# One row per change sequence number; rows sharing one are identical copies.
CHANGE_DEDUP = "SELECT DISTINCT * FROM order_changes"


def _on_merged_orders(sql: str) -> str:
    """The relational query ``sql`` with the merged orders in place of ``shop_orders``."""
    source = "FROM shop_orders o"
    assert source in sql
    return sql.replace(source, f"FROM ({ORDER_CHANGES_MERGE}) o")


SUMMARY_BY_CATEGORY = _on_merged_orders(relational_sql.SUMMARY_BY_CATEGORY)
SUMMARY_BY_CITY = _on_merged_orders(relational_sql.SUMMARY_BY_CITY)
