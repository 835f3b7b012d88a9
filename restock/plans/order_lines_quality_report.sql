-- Problem counts of order lines per load date.
WITH d AS (
    SELECT order_id, "timestamp", sku_id, sku, price, qty, loaded_at, count(*) AS copies
    FROM order_lines GROUP BY ALL
)
SELECT CAST(loaded_at AS DATE) AS load_day,
       CAST(SUM(copies) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN order_id IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_order_id,
       CAST(SUM(CASE WHEN "timestamp" IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_timestamp,
       CAST(SUM(CASE WHEN sku_id IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_sku_id,
       CAST(SUM(CASE WHEN sku IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_sku,
       CAST(SUM(CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN copies ELSE 0 END) AS BIGINT) AS null_price,
       CAST(SUM(CASE WHEN qty IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_qty,
       CAST(SUM(CASE WHEN qty <= 0 THEN copies ELSE 0 END) AS BIGINT) AS bad_qty,
       CAST(SUM(copies - 1) AS BIGINT) AS repeated,
       CAST(SUM(CASE WHEN loaded_at > "timestamp" + INTERVAL 24 HOUR THEN copies ELSE 0 END) AS BIGINT) AS late
FROM d GROUP BY CAST(loaded_at AS DATE)
