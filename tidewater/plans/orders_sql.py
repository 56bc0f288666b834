"""Expected-result SQL (DuckDB dialect) for the weekly order extract, run date
2025-09-15 (days 2025-09-07 to 2025-09-13), country 'US'."""


def _extract(table: str, country: str = "= 'US'") -> str:
    return f"""
SELECT order_id, dt FROM {table}
WHERE dt IS NOT NULL AND country {country}
  AND CAST(timezone('UTC', dt) AS DATE) BETWEEN DATE '2025-09-07' AND DATE '2025-09-13'"""


SALES_WEEKLY_EXTRACT_SQL = _extract("sold_orders")
RETURNS_WEEKLY_EXTRACT_SQL = _extract("returned_orders")

STAGE_AND_EXPORT_ORDERS_SQL = f"""
SELECT 'sales' AS extract, order_id, dt FROM ({SALES_WEEKLY_EXTRACT_SQL})
UNION ALL
SELECT 'returns' AS extract, order_id, dt FROM ({RETURNS_WEEKLY_EXTRACT_SQL})"""

WEEKLY_EXTRACT_ALL_COUNTRIES_SQL = """
SELECT 'sales' AS extract, country, order_id, dt FROM sold_orders
WHERE dt IS NOT NULL AND country IS NOT NULL
  AND CAST(timezone('UTC', dt) AS DATE) BETWEEN DATE '2025-09-07' AND DATE '2025-09-13'
UNION ALL
SELECT 'returns' AS extract, country, order_id, dt FROM returned_orders
WHERE dt IS NOT NULL AND country IS NOT NULL
  AND CAST(timezone('UTC', dt) AS DATE) BETWEEN DATE '2025-09-07' AND DATE '2025-09-13'"""

RESENT_ORDER_ROWS_SQL = """
WITH runs AS (
  SELECT CAST(unnest(generate_series(DATE '2025-06-10', DATE '2025-10-31', INTERVAL 1 DAY)) AS DATE) AS as_of
),
extracts AS (SELECT 'sales' AS extract UNION ALL SELECT 'returns'),
days AS (
  SELECT 'sales' AS extract, CAST(timezone('UTC', dt) AS DATE) AS d FROM sold_orders
  WHERE dt IS NOT NULL AND country = 'US'
  UNION ALL
  SELECT 'returns', CAST(timezone('UTC', dt) AS DATE) FROM returned_orders
  WHERE dt IS NOT NULL AND country = 'US'
)
SELECT r.as_of, x.extract, count(s.d) AS exported,
       count(CASE WHEN s.d <> r.as_of - 2 THEN 1 END) AS resent
FROM runs r CROSS JOIN extracts x
LEFT JOIN days s ON s.extract = x.extract AND s.d BETWEEN r.as_of - 8 AND r.as_of - 2
GROUP BY r.as_of, x.extract"""
