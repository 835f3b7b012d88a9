-- Stock request lines that cannot be answered as given.
WITH d AS (SELECT DISTINCT * FROM stock_requests),
k AS (SELECT DISTINCT sku_id FROM forecast_upload),
c AS (SELECT request_id, sku_id, count(*) AS n FROM d GROUP BY ALL),
f AS (
    SELECT d.request_id, d.line_no, d.sku_id,
           (d.horizon_days IS NOT NULL AND d.horizon_days NOT IN (7, 14, 21)) AS bad_horizon,
           (d.confidence_level IS NOT NULL AND d.confidence_level NOT IN (CAST(0.1 AS DOUBLE), CAST(0.5 AS DOUBLE), CAST(0.9 AS DOUBLE))) AS bad_level,
           (k.sku_id IS NULL) AS unknown_sku,
           COALESCE(d.stock < 0, false) AS negative_stock,
           (c.n > 1) AS repeated_sku
    FROM d LEFT JOIN k ON k.sku_id = d.sku_id
    LEFT JOIN c ON c.request_id = d.request_id AND c.sku_id = d.sku_id
)
SELECT * FROM f WHERE bad_horizon OR bad_level OR unknown_sku OR negative_stock OR repeated_sku
