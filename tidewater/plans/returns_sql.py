"""Expected-result SQL (DuckDB dialect) for the reports on returned orders."""

_ORDERS = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dt NULLS LAST, country NULLS LAST, amount NULLS LAST) AS place
  FROM sold_orders
),
sold AS (
  SELECT order_id, dt, upper(trim(country, ' ')) AS country, coalesce(amount, 0) AS amount,
         CAST(date_trunc('week', timezone('UTC', dt)) AS DATE) AS sale_week
  FROM ranked WHERE place = 1 AND dt IS NOT NULL
),
back AS (
  SELECT order_id, dt, coalesce(amount, 0) AS amount
  FROM (SELECT DISTINCT order_id, dt, country, amount FROM returned_orders)
)"""

SALES_RETURN_RATES_SQL = f"""
WITH {_ORDERS},
per_order AS (SELECT order_id, sum(amount) AS returned FROM back GROUP BY order_id)
SELECT sale_week, country, count(*) AS orders, count(returned) AS returned_orders, sum(amount) AS sold_amount,
       coalesce(sum(returned), 0) AS returned_amount, count(returned) / count(*) AS return_rate
FROM sold LEFT JOIN per_order USING (order_id)
GROUP BY sale_week, country"""

RETURNS_STILL_DUE_SQL = f"""
WITH {_ORDERS},
early AS (SELECT *, (DATE '2025-09-15' - sale_week) // 7 - 1 AS week_age FROM sold WHERE timezone('UTC', dt) < TIMESTAMP '2025-09-15'),
came AS (
  SELECT e.sale_week, e.country, b.amount,
         greatest((CAST(date_trunc('week', timezone('UTC', b.dt)) AS DATE) - e.sale_week) // 7, 0) AS age
  FROM early e JOIN back b USING (order_id) WHERE timezone('UTC', b.dt) < TIMESTAMP '2025-09-15'
),
ages AS (SELECT unnest(range((SELECT max(week_age) + 1 FROM early))) AS age),
rates AS (
  SELECT age, coalesce((SELECT sum(amount) FROM came c WHERE c.age = a.age), 0)
              / nullif((SELECT sum(amount) FROM early e WHERE e.week_age >= a.age), 0) AS rate
  FROM ages a
),
weeks AS (SELECT sale_week, country, week_age, sum(amount) AS sold_amount FROM early GROUP BY ALL),
returned AS (SELECT sale_week, country, sum(amount) AS returned_amount FROM came GROUP BY ALL)
SELECT w.sale_week, w.country, w.sold_amount, coalesce(r.returned_amount, 0),
       w.sold_amount * coalesce((SELECT sum(rate) FROM rates WHERE age > w.week_age), 0) AS due_amount
FROM weeks w LEFT JOIN returned r ON w.sale_week = r.sale_week AND w.country IS NOT DISTINCT FROM r.country"""
