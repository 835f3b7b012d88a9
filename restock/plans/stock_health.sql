-- Shares of products out of stock and stocked but idle.
WITH r AS (
    SELECT sku_id, stock FROM (
        SELECT sku_id, stock, row_number() OVER (PARTITION BY sku_id ORDER BY read_at DESC, reading_id DESC) AS rn
        FROM stock_readings WHERE stock IS NOT NULL) WHERE rn = 1
),
hi AS (SELECT max(CAST("timestamp" AS DATE)) AS d FROM order_lines WHERE "timestamp" IS NOT NULL),
recent AS (
    SELECT sku_id, SUM(qty) AS units FROM order_lines, hi
    WHERE "timestamp" IS NOT NULL AND sku_id IS NOT NULL AND CAST("timestamp" AS DATE) > hi.d - 14
    GROUP BY sku_id
)
SELECT CAST(count(*) AS BIGINT) AS n_products,
       avg(CASE WHEN r.stock <= 0 THEN 1.0 ELSE 0.0 END) AS out_of_stock_share,
       avg(CASE WHEN r.stock > 0 AND COALESCE(recent.units, 0) <= 0 THEN 1.0 ELSE 0.0 END) AS idle_share
FROM r LEFT JOIN recent USING (sku_id)
