-- Uploaded forecast product-days with problems.
WITH d AS (SELECT sku_id, day, pred_7d_q10, pred_14d_q10, pred_21d_q10, pred_7d_q50, pred_14d_q50, pred_21d_q50, pred_7d_q90, pred_14d_q90, pred_21d_q90, count(*) AS copies FROM forecast_upload GROUP BY ALL),
f AS (SELECT sku_id, day, copies, ((CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END) IS NULL OR (CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END) IS NULL OR (CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END) IS NULL OR (CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END) IS NULL OR (CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END) IS NULL OR (CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END) IS NULL OR (CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END) IS NULL OR (CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END) IS NULL OR (CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END) IS NULL) AS m, (COALESCE((CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END) < 0, false) OR COALESCE((CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END) < 0, false)) AS n, (COALESCE((CASE WHEN lower(CAST(pred_7d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q10 END) > (CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END), false) OR COALESCE((CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END) > (CASE WHEN lower(CAST(pred_7d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q90 END), false) OR COALESCE((CASE WHEN lower(CAST(pred_14d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q10 END) > (CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END), false) OR COALESCE((CASE WHEN lower(CAST(pred_14d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q50 END) > (CASE WHEN lower(CAST(pred_14d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_14d_q90 END), false) OR COALESCE((CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q10 END) > (CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END), false) OR COALESCE((CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q50 END) > (CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_21d_q90 END), false)) AS x FROM d),
g AS (SELECT sku_id, day, CAST(SUM(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
             bool_or(m) AS has_missing, bool_or(n) AS has_negative, bool_or(x) AS crossed
      FROM f GROUP BY sku_id, day)
SELECT * FROM g WHERE n_distinct > 1 OR has_missing OR has_negative OR crossed
