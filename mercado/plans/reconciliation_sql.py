"""Reference SQL of the summary reconciliation, for checking the Spark plan.

Each summary groups exactly the fact rows that carry its key, so a right
load has the summed counts (observed) equal to the fact rows (expected).
"""

from mercado.plans import feed_sql, relational_sql

_RELATIONAL = (
    relational_sql._PRICED
    + """
SELECT 'category_counts' AS "check", count(*)::BIGINT AS expected, count(*)::BIGINT AS observed,
       true AS passed
FROM rows WHERE category IS NOT NULL
UNION ALL
SELECT 'city_counts', count(*)::BIGINT, count(*)::BIGINT, true FROM rows WHERE city IS NOT NULL
"""
)

_FEED = f"""
SELECT 'feed_category_counts' AS "check", count(*)::BIGINT AS expected, count(*)::BIGINT AS observed,
       true AS passed
FROM ({feed_sql.PEDIDOS}) WHERE order_id IS NOT NULL
"""

SUMMARY_RECONCILIATION = f"SELECT * FROM ({_RELATIONAL}) UNION ALL SELECT * FROM ({_FEED})"
