-- Distinct (product, name, price) entries.
SELECT DISTINCT sku_id, sku, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price
FROM order_lines WHERE sku_id IS NOT NULL
