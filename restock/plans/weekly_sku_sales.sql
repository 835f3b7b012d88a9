-- Units and revenue per product per Sunday-labelled week, empty weeks as zero.
WITH l AS (
    SELECT sku_id, CAST("timestamp" AS DATE) AS day, qty, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price
    FROM order_lines WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
),
wk AS (SELECT sku_id, CAST(day + (6 - ((dayofweek(day) + 6) % 7)) * INTERVAL 1 DAY AS DATE) AS week_end, qty, price FROM l),
agg AS (
    SELECT sku_id, week_end, SUM(qty) AS units,
           SUM(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END) AS revenue
    FROM wk GROUP BY ALL
),
b AS (SELECT min(week_end) AS lo, max(week_end) AS hi FROM agg),
grid AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS week_end
    FROM (SELECT DISTINCT sku_id FROM agg) s, b, generate_series(b.lo, b.hi, INTERVAL 7 DAY) AS g(d)
)
SELECT grid.sku_id, grid.week_end, CAST(COALESCE(agg.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(agg.revenue, 0) AS DOUBLE) AS revenue
FROM grid LEFT JOIN agg ON agg.sku_id = grid.sku_id AND agg.week_end = grid.week_end
