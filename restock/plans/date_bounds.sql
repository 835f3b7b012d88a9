-- Extent of the order history.
SELECT min(CAST("timestamp" AS DATE)) AS first_day, max(CAST("timestamp" AS DATE)) AS last_day,
       CAST(date_diff('day', min(CAST("timestamp" AS DATE)), max(CAST("timestamp" AS DATE))) + 1 AS BIGINT) AS n_days,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT sku_id) AS BIGINT) AS n_products,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM order_lines
