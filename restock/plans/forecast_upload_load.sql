-- The uploaded forecast rows as given, NaN as NULL.
SELECT sku_id, day,
       CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END AS pred_7d_q10,
       CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END AS pred_14d_q10,
       CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END AS pred_21d_q10,
       CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END AS pred_7d_q50,
       CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END AS pred_14d_q50,
       CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END AS pred_21d_q50,
       CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END AS pred_7d_q90,
       CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END AS pred_14d_q90,
       CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END AS pred_21d_q90
FROM forecast_upload
