-- Revenue, units and distinct orders per date of the whole history.
WITH l AS (
    SELECT CAST("timestamp" AS DATE) AS day, order_id, qty, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price
    FROM order_lines WHERE "timestamp" IS NOT NULL
),
agg AS (
    SELECT day, SUM(qty) AS units, SUM(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END) AS revenue,
           count(DISTINCT order_id) AS n_orders
    FROM l GROUP BY day
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM l),
cal AS (SELECT CAST(g.d AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d))
SELECT cal.day, CAST(COALESCE(units, 0) AS BIGINT) AS units, CAST(COALESCE(revenue, 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(n_orders, 0) AS BIGINT) AS n_orders
FROM cal LEFT JOIN agg USING (day)
