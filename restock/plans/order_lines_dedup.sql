-- Distinct order lines with their copy counts.
SELECT order_id, "timestamp", sku_id, sku, price, qty, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM order_lines GROUP BY ALL
