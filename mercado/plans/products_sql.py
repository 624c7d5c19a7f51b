"""Reference SQL of the product reports, for checking the Spark plans in DuckDB."""

ALSO_BOUGHT = """
WITH bought AS (
  SELECT DISTINCT o.customer_id, o.product_id FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id JOIN shop_products p ON o.product_id = p.product_id
),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
),
buyers AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id)
SELECT product_id, (row_number() OVER first_shared)::INT AS position, other_product_id,
       shared_customers::BIGINT AS shared_customers, shared_customers / customers AS share
FROM shared JOIN buyers USING (product_id)
WINDOW first_shared AS (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id)
QUALIFY position <= 10
"""
