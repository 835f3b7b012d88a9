-- Each product's first and last order date, active days, units and lines.
SELECT sku_id, min(CAST("timestamp" AS DATE)) AS first_day, max(CAST("timestamp" AS DATE)) AS last_day,
       CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) AS active_days,
       CAST(SUM(qty) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS n_lines
FROM order_lines WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY sku_id
