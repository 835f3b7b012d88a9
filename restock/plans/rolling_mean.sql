-- Trailing 7-day mean of units per product and date.

WITH l AS (
    SELECT sku_id, CAST("timestamp" AS DATE) AS day, qty
    FROM order_lines
    WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
),
q AS (SELECT sku_id, day, SUM(qty) AS qty FROM l GROUP BY sku_id, day),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM l),
grid AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS day
    FROM (SELECT DISTINCT sku_id FROM l) s, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
),
panel AS (
    SELECT grid.sku_id, grid.day, CAST(COALESCE(q.qty, 0) AS BIGINT) AS qty
    FROM grid LEFT JOIN q ON q.sku_id = grid.sku_id AND q.day = grid.day
),
f AS (SELECT sku_id, day, qty, count(qty) OVER w7 AS c7, avg(qty) OVER w7 AS a7, list_sort(list(qty) OVER w7) AS s7 FROM panel WINDOW w7 AS (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT sku_id, day, CASE WHEN c7 = 7 THEN CAST(a7 AS DOUBLE) END AS qty_7d_avg FROM f
