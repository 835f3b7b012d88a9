-- Units sold over the next 7, 14 and 21 days.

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
)
SELECT sku_id, day, CASE WHEN count(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) = 7 THEN CAST(sum(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS DOUBLE) END AS next_7d, CASE WHEN count(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) = 14 THEN CAST(sum(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS DOUBLE) END AS next_14d, CASE WHEN count(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) = 21 THEN CAST(sum(qty) OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) AS DOUBLE) END AS next_21d FROM panel
