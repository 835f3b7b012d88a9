-- Each stock reading once, the copy that arrived first (ties: smallest values, NULL first).
SELECT reading_id, sku_id, read_at, arrived_at, stock FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id
                                 ORDER BY arrived_at, stock NULLS FIRST, sku_id, read_at) AS rn
    FROM stock_readings) WHERE rn = 1
