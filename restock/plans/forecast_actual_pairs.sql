-- Forecast cells next to the units sold over their horizon.
WITH fc AS (SELECT sku_id, day, CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END AS pred_7d_q10, CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END AS pred_14d_q10, CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END AS pred_21d_q10, CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END AS pred_7d_q50, CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END AS pred_14d_q50, CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END AS pred_21d_q50, CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END AS pred_7d_q90, CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END AS pred_14d_q90, CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END AS pred_21d_q90 FROM forecast_upload),
daily AS (SELECT sku_id, CAST("timestamp" AS DATE) AS d, SUM(qty) AS u FROM order_lines
           WHERE "timestamp" IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL),
lastday AS (SELECT max(CAST("timestamp" AS DATE)) AS hi FROM order_lines WHERE "timestamp" IS NOT NULL),
long_ AS (
    SELECT sku_id, day, 7 AS horizon, CAST(0.1 AS DOUBLE) AS quantile, pred_7d_q10 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 14 AS horizon, CAST(0.1 AS DOUBLE) AS quantile, pred_14d_q10 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 21 AS horizon, CAST(0.1 AS DOUBLE) AS quantile, pred_21d_q10 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 7 AS horizon, CAST(0.5 AS DOUBLE) AS quantile, pred_7d_q50 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 14 AS horizon, CAST(0.5 AS DOUBLE) AS quantile, pred_14d_q50 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 21 AS horizon, CAST(0.5 AS DOUBLE) AS quantile, pred_21d_q50 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 7 AS horizon, CAST(0.9 AS DOUBLE) AS quantile, pred_7d_q90 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 14 AS horizon, CAST(0.9 AS DOUBLE) AS quantile, pred_14d_q90 AS forecast FROM fc
    UNION ALL SELECT sku_id, day, 21 AS horizon, CAST(0.9 AS DOUBLE) AS quantile, pred_21d_q90 AS forecast FROM fc
),
act AS (
    SELECT k.sku_id, k.day, h.horizon, COALESCE(SUM(d.u), 0) AS actual
    FROM (SELECT DISTINCT sku_id, day FROM fc) k CROSS JOIN (VALUES (7), (14), (21)) h(horizon)
    LEFT JOIN daily d ON d.sku_id = k.sku_id AND d.d > k.day AND d.d <= k.day + h.horizon
    GROUP BY ALL
),
pairs AS (
    SELECT l.sku_id, l.day, l.horizon, l.quantile, l.forecast, CAST(a.actual AS BIGINT) AS actual
    FROM long_ l JOIN act a USING (sku_id, day, horizon), lastday
    WHERE l.day + l.horizon <= lastday.hi
)
SELECT * FROM pairs
