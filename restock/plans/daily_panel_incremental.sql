-- Units, lines and latest load time per product and order date.
SELECT sku_id, CAST("timestamp" AS DATE) AS day, CAST(SUM(qty) AS BIGINT) AS qty, CAST(count(*) AS BIGINT) AS n_lines,
       max(loaded_at) AS last_loaded_at
FROM order_lines WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY sku_id, CAST("timestamp" AS DATE)
