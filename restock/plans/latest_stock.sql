-- Latest stock count per product (ties: larger reading id), with its distinct readings.
WITH r AS (SELECT * FROM stock_readings WHERE stock IS NOT NULL),
b AS (
    SELECT sku_id, reading_id, read_at, stock,
           row_number() OVER (PARTITION BY sku_id ORDER BY read_at DESC, reading_id DESC, arrived_at, stock) AS rn
    FROM r
),
n AS (SELECT sku_id, count(DISTINCT reading_id) AS n_readings FROM r GROUP BY sku_id)
SELECT b.sku_id, reading_id, read_at, stock, CAST(n_readings AS BIGINT) AS n_readings
FROM b JOIN n USING (sku_id) WHERE rn = 1
