-- Units per date, product, name and price.
WITH c AS (
    SELECT CAST("timestamp" AS DATE) AS day, sku_id, sku, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price, qty
    FROM order_lines WHERE "timestamp" IS NOT NULL
)
SELECT day, sku_id, sku, price, CAST(COALESCE(SUM(qty), 0) AS BIGINT) AS qty
FROM c WHERE sku_id IS NOT NULL AND sku IS NOT NULL AND price IS NOT NULL
GROUP BY day, sku_id, sku, price
