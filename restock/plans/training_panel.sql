-- Product-by-day panel repeated once per catalog entry of the product.
WITH c AS (
    SELECT sku_id, "timestamp" AS ts, sku, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price, qty
    FROM order_lines
),
sums AS (
    SELECT CAST(ts AS DATE) AS day, sku_id, sku, price, SUM(qty) AS qty
    FROM c
    WHERE ts IS NOT NULL AND sku_id IS NOT NULL AND sku IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM sums),
grid AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS day
    FROM (SELECT DISTINCT sku_id FROM sums) s, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
),
rows_ AS (
    SELECT grid.day, grid.sku_id, sums.sku, sums.price, COALESCE(sums.qty, 0) AS qty
    FROM grid LEFT JOIN sums ON sums.sku_id = grid.sku_id AND sums.day = grid.day
),
catalog AS (SELECT DISTINCT sku_id, sku AS c_sku, price AS c_price FROM c)
SELECT r.day, r.sku_id, COALESCE(r.sku, k.c_sku) AS sku, COALESCE(r.price, k.c_price) AS price,
       CAST(r.qty AS BIGINT) AS qty
FROM rows_ r JOIN catalog k ON k.sku_id = r.sku_id
