-- Gap-free product-by-day panel, name and price carried forward.
WITH l AS (
    SELECT sku_id, CAST("timestamp" AS DATE) AS day, "timestamp" AS ts, order_id, sku,
           CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price, qty
    FROM order_lines
    WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
),
first_sku AS (
    SELECT sku_id, day, sku FROM (
        SELECT sku_id, day, sku,
               row_number() OVER (PARTITION BY sku_id, day ORDER BY ts, order_id NULLS FIRST, sku) AS rn
        FROM l WHERE sku IS NOT NULL) WHERE rn = 1
),
first_price AS (
    SELECT sku_id, day, price FROM (
        SELECT sku_id, day, price,
               row_number() OVER (PARTITION BY sku_id, day ORDER BY ts, order_id NULLS FIRST, price) AS rn
        FROM l WHERE price IS NOT NULL) WHERE rn = 1
),
q AS (SELECT sku_id, day, SUM(qty) AS qty FROM l GROUP BY sku_id, day),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM l),
grid AS (
    SELECT s.sku_id, CAST(g.d AS DATE) AS day
    FROM (SELECT DISTINCT sku_id FROM l) s, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
),
p AS (
    SELECT grid.sku_id, grid.day, COALESCE(q.qty, 0) AS qty, fs.sku, fp.price
    FROM grid
    LEFT JOIN q ON q.sku_id = grid.sku_id AND q.day = grid.day
    LEFT JOIN first_sku fs ON fs.sku_id = grid.sku_id AND fs.day = grid.day
    LEFT JOIN first_price fp ON fp.sku_id = grid.sku_id AND fp.day = grid.day
)
SELECT day, sku_id,
       COALESCE(last_value(sku IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(sku IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY day
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS sku,
       COALESCE(last_value(price IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(price IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY day
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price,
       CAST(qty AS BIGINT) AS qty
FROM p
