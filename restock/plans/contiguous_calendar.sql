-- Every date from the first to the last order date.
WITH b AS (SELECT min(CAST("timestamp" AS DATE)) AS lo, max(CAST("timestamp" AS DATE)) AS hi FROM order_lines)
SELECT CAST(g.d AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
