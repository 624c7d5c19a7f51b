"""Reference SQL of the relational job's outputs, for checking the Spark plans.

Each constant is one DuckDB query over the source relations registered as
views under their table names (``shop_orders``, ``shop_customers``,
``shop_products``).  They state what the jobs compute in plain SQL, with none
of the staging, snapshots or partitioning of the Spark plans, and the tests
compare the two.  Outputs that carry the run's clock reading
(``processed_at``) have no reference query.
"""

# The eleven-column order detail of the inner star join.
ORDER_DETAIL = """
SELECT o.order_id::BIGINT AS order_id, c.name AS customer, c.email AS email, c.city AS city,
       p.name AS product, p.category AS category, o.quantity::BIGINT AS quantity,
       p.price::DOUBLE AS price, o.discount_pct::DOUBLE AS discount_pct,
       lpad(year(o.order_date)::VARCHAR, 4, '0') || strftime(o.order_date, '-%m-%d') AS order_date,
       o.status AS status
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_products p ON o.product_id = p.product_id
"""

# Priced rows of orders_clean, without processed_at; total_cents is the total in cents.
_PRICED = f"""
WITH detail AS ({ORDER_DETAIL}),
priced AS (
  SELECT *, quantity * price AS subtotal, quantity * price * (discount_pct / 100) AS discount_value
  FROM detail
),
clean AS (
  SELECT order_id, customer, email, city, product, category, quantity, price, discount_pct,
         order_date::DATE::TIMESTAMP AS order_date, status, subtotal, discount_value,
         round_even((subtotal - discount_value) * 100, 0) / 100 AS total,
         month(order_date::DATE)::BIGINT AS month, quarter(order_date::DATE)::BIGINT AS quarter
  FROM priced
),
rows AS (
  SELECT *,
         CASE WHEN total >= 1000 THEN 'premium' WHEN total >= 200 THEN 'medium' ELSE 'basic' END
           AS segment,
         round_even(total * 100, 0)::BIGINT AS total_cents
  FROM clean
)
"""


def _half_even_mean(cents_sum: str, n: str) -> str:
    """Exact mean of integer cents, rounded half to even to a cent, as money."""
    r = f"((({cents_sum}) % ({n}) + ({n})) % ({n}))"
    q = f"((({cents_sum}) - {r}) // ({n}))"
    bump = f"CASE WHEN 2 * {r} > ({n}) OR (2 * {r} = ({n}) AND {q} % 2 <> 0) THEN 1 ELSE 0 END"
    return f"CASE WHEN ({n}) > 0 THEN ({q} + {bump})::DOUBLE / 100 END"


SUMMARY_BY_CATEGORY = (
    _PRICED
    + f"""
SELECT category, count(*)::BIGINT AS total_orders,
       coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue,
       {_half_even_mean("sum(total_cents)::HUGEINT", "count(total_cents)")} AS avg_ticket
FROM rows WHERE category IS NOT NULL GROUP BY category
"""
)

SUMMARY_BY_CITY = (
    _PRICED
    + """
SELECT city, count(*)::BIGINT AS total_orders, coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue
FROM rows WHERE city IS NOT NULL GROUP BY city
"""
)

VALIDATE = (
    _PRICED
    + """
SELECT 'not_empty' AS "check", count(*)::BIGINT AS observed, count(*) > 0 AS passed FROM rows
"""
)

NEGATIVE_TOTALS = (
    _PRICED
    + """
SELECT order_id, quantity, price, discount_pct, total FROM rows WHERE total < 0
"""
)

NEGATIVE_CHECK = (
    _PRICED
    + """
SELECT 'no_negative_total' AS "check", count(*) FILTER (WHERE total < 0)::BIGINT AS observed,
       count(*) FILTER (WHERE total < 0) = 0 AS passed
FROM rows
"""
)

DROPPED_ORDERS = """
SELECT o.order_id::BIGINT AS order_id, o.customer_id::BIGINT AS customer_id,
       o.product_id::BIGINT AS product_id,
       CASE WHEN o.customer_id IS NULL THEN 'customer_null'
            WHEN c.customer_id IS NULL THEN 'customer_unknown'
            WHEN o.product_id IS NULL THEN 'product_null'
            ELSE 'product_unknown' END AS reason
FROM shop_orders o
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
"""

LOAD_COUNTS = f"""
WITH detail AS ({ORDER_DETAIL}), n AS (SELECT count(*)::BIGINT AS c FROM detail)
SELECT stage, c AS row_count
FROM n, (VALUES ('extracted'), ('transformed'), ('loaded')) s(stage)
"""

CONTROL_TOTAL = (
    _PRICED
    + """
, total AS (SELECT coalesce(sum(total_cents), 0)::HUGEINT AS cents FROM rows)
SELECT cents::DOUBLE / 100 AS total_sales,
       '$' || CASE WHEN cents < 0 THEN '-' ELSE '' END
           || format('{:,}', abs(cents) // 100) || '.' || lpad((abs(cents) % 100)::VARCHAR, 2, '0')
         AS total_sales_text
FROM total
"""
)

CITY_CATEGORY_REVENUE = (
    _PRICED
    + """
SELECT city, category, count(*)::BIGINT AS total_orders,
       coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue
FROM rows WHERE city IS NOT NULL AND category IS NOT NULL GROUP BY city, category
"""
)

REVENUE_BY_SEGMENT_QUARTER = (
    _PRICED
    + """
SELECT segment, quarter, count(*)::BIGINT AS total_orders,
       coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue
FROM rows GROUP BY segment, quarter
"""
)

REVENUE_BY_YEAR_MONTH_CATEGORY = (
    _PRICED
    + f"""
SELECT year(order_date)::BIGINT AS order_year, month, category, count(*)::BIGINT AS total_orders,
       coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue,
       {_half_even_mean("sum(total_cents)::HUGEINT", "count(total_cents)")} AS avg_ticket
FROM rows WHERE order_date IS NOT NULL AND category IS NOT NULL
GROUP BY year(order_date), month, category
"""
)

ORDER_CALENDAR_FIELDS = """
SELECT order_id::BIGINT AS order_id,
       lpad(year(order_date)::VARCHAR, 4, '0') || strftime(order_date, '-%m-%d') AS order_date_text,
       order_date::TIMESTAMP AS order_ts, month(order_date)::BIGINT AS month,
       quarter(order_date)::BIGINT AS quarter
FROM shop_orders
"""

ROUNDING_RULES = f"""
WITH detail AS ({ORDER_DETAIL}),
raw AS (
  SELECT order_id, quantity * price - quantity * price * (discount_pct / 100) AS raw_total FROM detail
)
SELECT order_id, raw_total,
       round_even(raw_total * 100, 0) / 100 AS total_half_even_scaled,
       printf('%.2f', raw_total)::DOUBLE AS total_half_even_exact,
       round(raw_total::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS total_half_away
FROM raw
"""

TOTAL_FORMULA_COMPARISON = (
    _PRICED
    + """
, both_totals AS (
  SELECT order_id, total AS total_by_subtraction,
         printf('%.2f', (quantity * price) * (1 - discount_pct / 100))::DOUBLE AS total_by_factor
  FROM rows
)
SELECT order_id, total_by_subtraction, total_by_factor,
       total_by_subtraction <> total_by_factor AS differs
FROM both_totals
"""
)

REVENUE_BY_STATUS = (
    _PRICED
    + """
SELECT status, count(*)::BIGINT AS total_orders,
       coalesce(sum(total_cents), 0)::DOUBLE / 100 AS revenue,
       CASE WHEN sum(coalesce(sum(total_cents), 0)) OVER () <> 0
            THEN coalesce(sum(total_cents), 0)::DOUBLE / sum(coalesce(sum(total_cents), 0)) OVER () END
         AS revenue_share
FROM rows GROUP BY status
"""
)

# Ten customers with the most revenue; ties go to the smaller customer id.
TOP_CUSTOMERS = """
WITH priced AS (
  SELECT o.customer_id, c.name AS customer, c.city,
         round_even((o.quantity * p.price::DOUBLE - o.quantity * p.price::DOUBLE * (o.discount_pct::DOUBLE / 100)) * 100, 0)
           / 100 AS total
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN shop_products p ON o.product_id = p.product_id
),
per_customer AS (
  SELECT customer_id, any_value(customer) AS customer, any_value(city) AS city, count(*)::BIGINT AS total_orders,
         coalesce(sum(round_even(total * 100, 0)::BIGINT), 0) AS cents
  FROM priced GROUP BY customer_id
)
SELECT (row_number() OVER (ORDER BY cents DESC, customer_id))::INT AS rank, customer_id, customer, city,
       total_orders, cents::DOUBLE / 100 AS revenue
FROM per_customer ORDER BY cents DESC, customer_id LIMIT 10
"""
