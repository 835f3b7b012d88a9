-- Request lines whose stock will not cover the forecast.
WITH fc AS (SELECT sku_id, day, CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END AS pred_7d_q10, CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END AS pred_14d_q10, CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END AS pred_21d_q10, CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END AS pred_7d_q50, CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END AS pred_14d_q50, CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END AS pred_21d_q50, CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END AS pred_7d_q90, CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END AS pred_14d_q90, CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END AS pred_21d_q90 FROM forecast_upload),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT fc.*, count(*) OVER (PARTITION BY sku_id, day) AS n_versions,
               row_number() OVER (PARTITION BY sku_id ORDER BY day DESC, pred_7d_q10 NULLS FIRST, pred_14d_q10 NULLS FIRST, pred_21d_q10 NULLS FIRST, pred_7d_q50 NULLS FIRST, pred_14d_q50 NULLS FIRST, pred_21d_q50 NULLS FIRST, pred_7d_q90 NULLS FIRST, pred_14d_q90 NULLS FIRST, pred_21d_q90 NULLS FIRST) AS rn
        FROM fc) WHERE rn = 1
),
a AS (SELECT r.request_id, r.line_no, r.sku_id, CAST(COALESCE(r.stock, 0) AS BIGINT) AS stock,
             CASE WHEN r.horizon_days = 7 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 10 THEN f.pred_7d_q10 WHEN r.horizon_days = 14 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 10 THEN f.pred_14d_q10 WHEN r.horizon_days = 21 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 10 THEN f.pred_21d_q10 WHEN r.horizon_days = 7 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 50 THEN f.pred_7d_q50 WHEN r.horizon_days = 14 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 50 THEN f.pred_14d_q50 WHEN r.horizon_days = 21 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 50 THEN f.pred_21d_q50 WHEN r.horizon_days = 7 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 90 THEN f.pred_7d_q90 WHEN r.horizon_days = 14 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 90 THEN f.pred_14d_q90 WHEN r.horizon_days = 21 AND CAST(round(r.confidence_level * 100) AS INTEGER) = 90 THEN f.pred_21d_q90 END AS forecast
      FROM stock_requests r LEFT JOIN latest f ON f.sku_id = r.sku_id)
SELECT * FROM a WHERE forecast IS NOT NULL AND stock - forecast <= 0
