"""Reference SQL of the customer reports, for checking the Spark plans in DuckDB."""

_BOUGHT = """
WITH bought AS (
  SELECT o.customer_id, o.product_id, p.category, o.order_date,
         round_even((o.quantity * p.price::DOUBLE - o.quantity * p.price::DOUBLE * (o.discount_pct::DOUBLE / 100)) * 100, 0)::BIGINT AS cents
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN shop_products p ON o.product_id = p.product_id
)
"""

RETENTION = (
    _BOUGHT
    + """
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM bought WHERE order_date IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::BIGINT AS months_since, count(*)::BIGINT AS customers,
       any_value(cohort_size)::BIGINT AS cohort_size, count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
)

RFM = (
    _BOUGHT
    + """
, figures AS (
  SELECT customer_id, max(order_date) AS last_order, count(*)::BIGINT AS orders, coalesce(sum(cents), 0)::BIGINT AS cents
  FROM bought GROUP BY customer_id
)
SELECT customer_id, last_order, orders, cents::DOUBLE / 100 AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INT AS monetary_score
FROM figures
"""
)
