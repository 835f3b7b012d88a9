WITH lines AS (
    SELECT sku_id, CAST("timestamp" AS DATE) AS day, qty FROM order_lines WHERE "timestamp" IS NOT NULL
), span AS (SELECT min(day) AS lo, max(day) AS hi FROM lines),
daily AS (SELECT sku_id, day, sum(qty) AS units FROM lines WHERE sku_id IS NOT NULL GROUP BY sku_id, day),
keys AS (SELECT DISTINCT sku_id, day FROM forecast_upload),
horizons AS (SELECT unnest([7, 14, 21]) AS horizon),
sales AS (
    SELECT keys.sku_id, keys.day, horizon,
           coalesce(sum(units) FILTER (daily.day > keys.day AND daily.day <= keys.day + horizon), 0) AS actual,
           coalesce(sum(units) FILTER (daily.day <= keys.day AND daily.day > keys.day - 60), 0) / 60.0 * horizon * 1.2 AS baseline
    FROM keys CROSS JOIN horizons LEFT JOIN daily
        ON daily.sku_id = keys.sku_id AND daily.day > keys.day - 60 AND daily.day <= keys.day + 21
    GROUP BY keys.sku_id, keys.day, horizon
), pairs AS (
    SELECT horizon, actual, baseline,
           CASE horizon WHEN 7 THEN pred_7d_q50 WHEN 14 THEN pred_14d_q50 ELSE pred_21d_q50 END AS model
    FROM forecast_upload JOIN sales USING (sku_id, day) CROSS JOIN span
    WHERE day - 59 >= lo AND day + horizon <= hi
)
SELECT CAST(h.horizon AS INT) AS horizon, count(model) AS n_pairs,
       coalesce(sum(greatest(actual - model, 0)), 0) AS model_shortage, coalesce(sum(greatest(model - actual, 0)), 0) AS model_excess,
       coalesce(sum(greatest(actual - baseline, 0)), 0) AS baseline_shortage,
       coalesce(sum(greatest(baseline - actual, 0)), 0) AS baseline_excess
FROM horizons h LEFT JOIN (SELECT * FROM pairs WHERE lower(CAST(model AS VARCHAR)) NOT IN ('nan', '-nan')) p ON p.horizon = h.horizon
GROUP BY h.horizon
