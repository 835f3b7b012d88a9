-- Moving-average forecast with a 20% uplift on the last order date.
WITH l AS (
    SELECT sku_id, CAST("timestamp" AS DATE) AS day, qty
    FROM order_lines WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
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
f AS (
    SELECT sku_id, day,
           CASE WHEN count(qty) OVER w = 60 THEN CAST(avg(qty) OVER w AS DOUBLE) END AS avg_60d
    FROM panel WINDOW w AS (PARTITION BY sku_id ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT sku_id, day, avg_60d, avg_60d * 7.0 * 1.2 AS base_7d, avg_60d * 14.0 * 1.2 AS base_14d,
       avg_60d * 21.0 * 1.2 AS base_21d
FROM f WHERE day = (SELECT hi FROM b)
