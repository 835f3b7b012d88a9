-- The first loading moment at which the week's units exceed the highest weekly forecast of the latest upload day.
WITH f AS (
    SELECT sku_id, day, max(CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) NOT IN ('nan', '-nan') THEN pred_7d_q90 END) AS forecast
    FROM forecast_upload GROUP BY sku_id, day QUALIFY day = max(day) OVER (PARTITION BY sku_id)
), totals AS (
    SELECT sku_id, day, forecast, loaded_at,
           sum(qty) OVER (PARTITION BY sku_id ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sold
    FROM order_lines JOIN f USING (sku_id)
    WHERE qty IS NOT NULL AND CAST("timestamp" AS DATE) BETWEEN day + 1 AND day + 7
)
SELECT sku_id, day, forecast, min(loaded_at) AS alerted_at, CAST(first(sold ORDER BY loaded_at) AS BIGINT) AS sold
FROM totals WHERE sold > forecast GROUP BY sku_id, day, forecast
