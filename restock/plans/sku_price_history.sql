-- Every (product, price) with first and last time seen, lines and units.
SELECT sku_id, price, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(SUM(qty) AS BIGINT) AS units
FROM order_lines
WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')
GROUP BY sku_id, price
