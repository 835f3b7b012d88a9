-- Status-filtered units per catalog entry on every observed order date.
WITH c AS (
    SELECT order_id, "timestamp" AS ts, sku_id, sku, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price, qty
    FROM order_lines
),
calendar AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM c WHERE ts IS NOT NULL),
catalog AS (SELECT DISTINCT sku_id, sku, price FROM c WHERE sku_id IS NOT NULL),
sold AS (
    SELECT CAST(c.ts AS DATE) AS day, c.sku_id, SUM(c.qty) AS qty
    FROM c JOIN order_status s ON c.order_id = s.order_id
    WHERE s.status_id IN (1, 3, 4, 5, 6)
    GROUP BY ALL
)
SELECT strftime(cal.day, '%Y-%m-%d') AS day, k.sku_id, k.sku, k.price, CAST(COALESCE(sold.qty, 0) AS BIGINT) AS qty
FROM calendar cal CROSS JOIN catalog k
LEFT JOIN sold ON sold.day = cal.day AND sold.sku_id = k.sku_id
