"""Reference SQL of the sales report, for checking the Spark plans.

DuckDB queries over the feed tables, building ``pedidos`` and
``resumen_categoria`` with the feed job's reference SQL and then reporting on
them.  Money text is built from integer cents so that it is exact.
"""

from __future__ import annotations

from mercado.plans.feed_sql import DAILY_CATEGORY_SUMMARY, PEDIDOS


def _money_digits(x: str) -> str:
    """Two decimals with a comma every three integer digits, from a double."""
    cents = f"round_even(({x}) * 100, 0)::HUGEINT"
    return (
        f"CASE WHEN {cents} < 0 THEN '-' ELSE '' END"
        f" || format('{{:,}}', abs({cents}) // 100) || '.'"
        f" || lpad((abs({cents}) % 100)::VARCHAR, 2, '0')"
    )


def _pad_right(s: str, width: int) -> str:
    return f"({s}) || repeat(' ', greatest({width} - length({s}), 0))"


def _pad_left(s: str, width: int) -> str:
    return f"repeat(' ', greatest({width} - length({s}), 0)) || ({s})"


KPIS = f"""
WITH pedidos AS ({PEDIDOS}),
agg AS (
  SELECT count(*)::BIGINT AS n, sum(round_even(total * 100, 0)::BIGINT)::HUGEINT AS s,
         count(total)::BIGINT AS m
  FROM pedidos
)
SELECT n AS pedidos, CASE WHEN m > 0 THEN s::DOUBLE / 100 END AS ingresos,
       CASE WHEN m > 0 THEN (sign(s) * ((2 * abs(s) + m) // (2 * m)))::DOUBLE / 100 END
         AS ticket_promedio
FROM agg
"""

BY_STATUS = f"""
WITH pedidos AS ({PEDIDOS}),
counts AS (SELECT estado, count(*)::BIGINT AS pedidos FROM pedidos GROUP BY estado)
SELECT estado, pedidos,
       row_number() OVER (ORDER BY pedidos DESC, estado ASC NULLS LAST)::INT AS position
FROM counts
"""

BY_CITY = f"""
WITH pedidos AS ({PEDIDOS}),
counts AS (SELECT ciudad, count(*)::BIGINT AS pedidos FROM pedidos GROUP BY ciudad)
SELECT ciudad, pedidos,
       row_number() OVER (ORDER BY pedidos DESC, ciudad ASC NULLS LAST)::INT AS position
FROM counts
"""

BY_CATEGORY = f"""
WITH resumen AS ({DAILY_CATEGORY_SUMMARY})
SELECT categoria, total_pedidos, ingresos,
       row_number() OVER (ORDER BY ingresos DESC, categoria ASC)::INT AS position
FROM resumen
"""

REPORT_LINES = f"""
WITH kpis AS ({KPIS}), by_status AS ({BY_STATUS}), by_city AS ({BY_CITY}),
by_category AS ({BY_CATEGORY})
SELECT 'kpis' AS section, 1 AS line_no, 'Total pedidos:     ' || pedidos::VARCHAR AS line FROM kpis
UNION ALL
SELECT 'kpis', 2, 'Ingresos totales: $' || {_money_digits("ingresos")} FROM kpis
UNION ALL
SELECT 'kpis', 3, 'Ticket promedio:  $' || {_money_digits("ticket_promedio")} FROM kpis
UNION ALL
SELECT 'estado', position, '  ' || {_pad_right("estado", 15)} || ' ' || pedidos::VARCHAR || ' pedidos'
FROM by_status
UNION ALL
SELECT 'ciudad', position, '  ' || {_pad_right("ciudad", 15)} || ' ' || pedidos::VARCHAR || ' pedidos'
FROM by_city
UNION ALL
SELECT 'categoria', position,
       '  ' || {_pad_right("categoria", 15)} || ' ' || {_pad_left("total_pedidos::VARCHAR", 5)}
       || ' pedidos   $' || {_pad_left(_money_digits("ingresos"), 10)}
FROM by_category
"""
