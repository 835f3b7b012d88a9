-- Every stock reading with a count, checked against the product's latest 7-day q10 forecast.
WITH fc AS (SELECT sku_id, day, CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END AS pred_7d_q10, CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END AS pred_14d_q10, CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END AS pred_21d_q10, CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END AS pred_7d_q50, CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END AS pred_14d_q50, CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END AS pred_21d_q50, CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END AS pred_7d_q90, CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END AS pred_14d_q90, CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END AS pred_21d_q90 FROM forecast_upload),
latest AS (
    SELECT sku_id, pred_7d_q10 FROM (
        SELECT fc.*, row_number() OVER (PARTITION BY sku_id ORDER BY day DESC, pred_7d_q10 NULLS FIRST, pred_14d_q10 NULLS FIRST, pred_21d_q10 NULLS FIRST, pred_7d_q50 NULLS FIRST, pred_14d_q50 NULLS FIRST, pred_21d_q50 NULLS FIRST, pred_7d_q90 NULLS FIRST, pred_14d_q90 NULLS FIRST, pred_21d_q90 NULLS FIRST) AS rn
        FROM fc) WHERE rn = 1
),
r AS (
    SELECT reading_id, sku_id, read_at, stock FROM (
        SELECT *, row_number() OVER (PARTITION BY reading_id
                                     ORDER BY arrived_at, sku_id NULLS FIRST, read_at NULLS FIRST, stock NULLS FIRST) AS rn
        FROM stock_readings WHERE stock IS NOT NULL) WHERE rn = 1
)
SELECT r.reading_id, r.sku_id, r.read_at, r.stock, l.pred_7d_q10 AS forecast,
       CAST(COALESCE(ceil(greatest(l.pred_7d_q10 - r.stock, 0)), 0) AS BIGINT) AS order_quantity,
       COALESCE(r.stock - l.pred_7d_q10 <= 0, false) AS low_stock
FROM r LEFT JOIN latest l ON l.sku_id = r.sku_id
