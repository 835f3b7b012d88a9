-- Per product and hour of counting: lowest, highest and last stock, each reading once and at most 48 hours late.
WITH h AS (
    SELECT *, date_trunc('hour', read_at) AS hour_start FROM stock_readings
    WHERE stock IS NOT NULL AND arrived_at - read_at <= INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at, stock, sku_id, read_at) = 1
)
SELECT sku_id, CAST(hour_start AS TIMESTAMP) AS hour_start, min(stock) AS min_stock, max(stock) AS max_stock,
       arg_max(stock, (read_at, reading_id)) AS last_stock, count(*) AS n_readings
FROM h GROUP BY sku_id, hour_start
