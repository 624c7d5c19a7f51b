"""Reference SQL of the feed jobs' outputs, for checking the Spark plans.

DuckDB queries over ``feed_posts`` and ``feed_users`` registered as views
under their table names, with the default seed of 42.  Each seeded draw is the
first 13 hex digits of an MD5 digest read as an integer over 2**52, the same
definition the Spark columns use, so both engines give identical values.
"""

from __future__ import annotations


def _u(column: str, seed: int = 42) -> str:
    digest = f"md5('{seed}:{column}:' || order_id::VARCHAR)"
    return f"(('0x' || substr({digest}, 1, 13))::UBIGINT::DOUBLE / 4503599627370496::DOUBLE)"


# Seeded orders: one per post with a non-null id, no deduplication.
SEEDED_ORDERS = f"""
WITH posts AS (SELECT id AS order_id, userId AS user_id FROM feed_posts WHERE id IS NOT NULL),
drawn AS (
  SELECT order_id, user_id,
    ['Laptop', 'Mouse', 'Teclado', 'Monitor', 'Audífonos'][floor(5 * {_u("producto")})::INT + 1]
      AS producto,
    (1 + floor(5 * {_u("cantidad")}))::BIGINT AS cantidad,
    printf('%.2f', 15::DOUBLE + 1485::DOUBLE * {_u("precio_unitario")})::DOUBLE AS precio_unitario,
    (CASE WHEN {_u("descuento_pct")} < 0.4 THEN 0 WHEN {_u("descuento_pct")} < 0.6 THEN 5
          WHEN {_u("descuento_pct")} < 0.8 THEN 10 ELSE 15 END)::BIGINT AS descuento_pct,
    CASE WHEN {_u("estado")} < 0.5 THEN 'completado' WHEN {_u("estado")} < 0.75 THEN 'pendiente'
         ELSE 'cancelado' END AS estado,
    ['Bogotá', 'Medellín', 'Cali', 'Barranquilla'][floor(4 * {_u("ciudad")})::INT + 1] AS ciudad
  FROM posts
)
SELECT order_id, user_id, producto,
  CASE producto WHEN 'Laptop' THEN 'Computadores' WHEN 'Mouse' THEN 'Periféricos'
    WHEN 'Teclado' THEN 'Periféricos' WHEN 'Monitor' THEN 'Pantallas' WHEN 'Audífonos' THEN 'Audio'
  END AS categoria,
  cantidad, precio_unitario, descuento_pct,
  printf('%.2f', (cantidad * precio_unitario) * (1 - descuento_pct / 100))::DOUBLE AS total,
  estado, ciudad
FROM drawn
"""

_KEYS = "(SELECT DISTINCT id AS order_id FROM feed_posts WHERE id IS NOT NULL)"

SEEDED_CHOICE_COLUMNS = f"""
SELECT order_id,
  ['Laptop', 'Mouse', 'Teclado', 'Monitor', 'Audífonos'][floor(5 * {_u("producto")})::INT + 1]
    AS producto,
  ['Bogotá', 'Medellín', 'Cali', 'Barranquilla'][floor(4 * {_u("ciudad")})::INT + 1] AS ciudad
FROM {_KEYS}
"""

SEEDED_WEIGHTED_COLUMNS = f"""
SELECT order_id,
  (CASE WHEN {_u("descuento_pct")} < 0.4 THEN 0 WHEN {_u("descuento_pct")} < 0.6 THEN 5
        WHEN {_u("descuento_pct")} < 0.8 THEN 10 ELSE 15 END)::BIGINT AS descuento_pct,
  CASE WHEN {_u("estado")} < 0.5 THEN 'completado' WHEN {_u("estado")} < 0.75 THEN 'pendiente'
       ELSE 'cancelado' END AS estado
FROM {_KEYS}
"""

SEEDED_NUMERIC_COLUMNS = f"""
SELECT order_id, (1 + floor(5 * {_u("cantidad")}))::BIGINT AS cantidad,
  printf('%.2f', 15::DOUBLE + 1485::DOUBLE * {_u("precio_unitario")})::DOUBLE AS precio_unitario
FROM {_KEYS}
"""

# pedidos of the daily job: seeded orders left-joined null-safely to every user record.
PEDIDOS = f"""
WITH orders AS ({SEEDED_ORDERS})
SELECT o.*, u.name AS nombre, u.email AS email
FROM orders o LEFT JOIN feed_users u ON o.user_id IS NOT DISTINCT FROM u.id
"""

DAILY_CATEGORY_SUMMARY = f"""
WITH pedidos AS ({PEDIDOS})
SELECT categoria, count(order_id)::BIGINT AS total_pedidos,
       coalesce(sum(round_even(total * 100, 0)::BIGINT), 0)::DOUBLE / 100 AS ingresos
FROM pedidos WHERE categoria IS NOT NULL GROUP BY categoria
"""

FULL_CATEGORY_SUMMARY = f"""
WITH pedidos AS ({PEDIDOS}),
cents AS (SELECT categoria, order_id, round_even(total * 100, 0)::BIGINT AS c FROM pedidos)
SELECT categoria, count(order_id)::BIGINT AS total_pedidos,
       coalesce(sum(c), 0)::DOUBLE / 100 AS ingresos,
       CASE WHEN count(c) > 0 THEN sum(c)::DOUBLE / (100 * count(c))::DOUBLE END AS ticket_promedio
FROM cents WHERE categoria IS NOT NULL GROUP BY categoria
"""

DAILY_VALIDATE = f"""
WITH pedidos AS ({PEDIDOS})
SELECT 'not_empty' AS "check", count(*)::BIGINT AS observed, count(*) > 0 AS passed FROM pedidos
"""

FULL_VALIDATE = f"""
WITH pedidos AS ({PEDIDOS})
SELECT 'not_empty' AS "check", count(*)::BIGINT AS observed, count(*) > 0 AS passed FROM pedidos
UNION ALL
SELECT 'no_negative_total', count(*) FILTER (WHERE total < 0)::BIGINT,
       count(*) FILTER (WHERE total < 0) = 0
FROM pedidos
"""

ORDER_KEYS = "SELECT id AS order_id, userId AS user_id FROM feed_posts"

USER_DIMENSION = "SELECT id AS user_id, name AS nombre, email FROM feed_users"

UNMATCHED_ORDERS = """
SELECT p.id AS order_id, p.userId AS user_id
FROM feed_posts p
WHERE p.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feed_users u WHERE u.id IS NOT DISTINCT FROM p.userId)
"""

DUPLICATE_USERS = """
SELECT id AS user_id, count(*)::BIGINT AS records, count(DISTINCT name)::BIGINT AS distinct_names,
       count(DISTINCT email)::BIGINT AS distinct_emails
FROM feed_users GROUP BY id HAVING count(*) >= 2
"""

REPEATED_POSTS = """
SELECT id AS post_id, count(*)::BIGINT AS deliveries, count(DISTINCT title)::BIGINT AS distinct_titles,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM feed_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

CONTROL_TOTAL = f"""
WITH pedidos AS ({PEDIDOS}),
total AS (SELECT coalesce(sum(round_even(total * 100, 0)::BIGINT), 0)::HUGEINT AS cents FROM pedidos)
SELECT cents::DOUBLE / 100 AS total_sales,
       '$' || CASE WHEN cents < 0 THEN '-' ELSE '' END
           || format('{{:,}}', abs(cents) // 100) || '.' || lpad((abs(cents) % 100)::VARCHAR, 2, '0')
         AS total_sales_text
FROM total
"""

LOAD_COUNTS = f"""
WITH pedidos AS ({PEDIDOS})
SELECT 'posts_extracted' AS stage, (SELECT count(*) FROM feed_posts)::BIGINT AS row_count
UNION ALL SELECT 'users_extracted', (SELECT count(*) FROM feed_users)::BIGINT
UNION ALL SELECT 'transformed', (SELECT count(*) FROM pedidos)::BIGINT
UNION ALL SELECT 'loaded', (SELECT count(*) FROM pedidos)::BIGINT
"""
