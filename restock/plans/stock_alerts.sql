-- Readings, each once as first arrived, whose stock the lowest weekly forecast of the latest upload day uses up.
WITH r AS (
    SELECT * FROM stock_readings WHERE stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at, stock, sku_id, read_at) = 1
),
u AS (
    SELECT sku_id, day, max(CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) NOT IN ('nan', '-nan') THEN pred_7d_q10 END) AS forecast
    FROM forecast_upload GROUP BY sku_id, day
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY day DESC) = 1
)
SELECT reading_id, sku_id, read_at, stock, forecast, CAST(ceil(forecast - stock) AS BIGINT) AS order_quantity
FROM r JOIN u USING (sku_id) WHERE stock - forecast <= 0
