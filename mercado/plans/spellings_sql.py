"""Reference SQL of the standard spellings, for checking the Spark plan in DuckDB."""

# All characters with the Unicode property White_Space.
_SPACE = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

STANDARD_SPELLINGS = rf"""
WITH counted AS (
  SELECT field, spelling, count(*) AS row_count FROM (
    SELECT 'city' AS field, city AS spelling FROM shop_customers
    UNION ALL SELECT 'category', category FROM shop_products
    UNION ALL SELECT 'status', status FROM shop_orders
  ) WHERE spelling IS NOT NULL GROUP BY ALL
),
forms AS (SELECT *, trim(regexp_replace(nfc_normalize(spelling), '{_SPACE}', ' ', 'g'), ' ') AS clean FROM counted),
best AS (
  SELECT field, lower(clean) AS key, clean AS standard FROM forms GROUP BY field, clean
  QUALIFY row_number() OVER (PARTITION BY field, lower(clean) ORDER BY sum(row_count) DESC, clean) = 1
)
SELECT field, spelling, standard, row_count::BIGINT AS row_count
FROM forms JOIN best USING (field) WHERE lower(clean) = key
"""
