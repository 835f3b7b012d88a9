-- Orders at the highest of 901 levels whose total stays within half the cost of the highest one.
WITH stocks AS (
    SELECT sku_id, greatest(first(stock ORDER BY read_at DESC, reading_id DESC, stock), 0) AS stock
    FROM stock_readings WHERE stock IS NOT NULL GROUP BY sku_id
), uploads AS (
    SELECT sku_id, day, max(CASE WHEN lower(CAST(pred_21d_q10 AS VARCHAR)) NOT IN ('nan', '-nan') THEN pred_21d_q10 END) AS a,
           max(CASE WHEN lower(CAST(pred_21d_q50 AS VARCHAR)) NOT IN ('nan', '-nan') THEN pred_21d_q50 END) AS b,
           max(CASE WHEN lower(CAST(pred_21d_q90 AS VARCHAR)) NOT IN ('nan', '-nan') THEN pred_21d_q90 END) AS c
    FROM forecast_upload GROUP BY sku_id, day QUALIFY day = max(day) OVER (PARTITION BY sku_id)
), prices AS (
    SELECT sku_id, first(price ORDER BY "timestamp" DESC, price DESC) AS cost FROM order_lines
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND lower(CAST(price AS VARCHAR)) NOT IN ('nan', '-nan') GROUP BY sku_id
), products AS (
    SELECT sku_id, stock, cost, list_sort([greatest(a, 0), greatest(b, 0), greatest(c, 0)]) AS f
    FROM stocks JOIN uploads USING (sku_id) JOIN prices USING (sku_id) WHERE a + b + c IS NOT NULL
), needs AS (
    SELECT sku_id, cost, k, CAST(greatest(ceil(CASE WHEN k <= 100 THEN f[1] * k / 100 WHEN k <= 500 THEN f[1] + (f[2] - f[1]) * (k - 100) / 400
                                                    ELSE f[2] + (f[3] - f[2]) * (k - 500) / 400 END - stock - 1e-6), 0) AS BIGINT) AS units
    FROM products, range(901) AS levels(k)
), totals AS (SELECT k, sum(CAST(units * cost AS DECIMAL(30, 6))) AS total FROM needs GROUP BY k),
best AS (SELECT max(k) AS k FROM totals WHERE 2 * total <= (SELECT total FROM totals WHERE k = 900))
SELECT sku_id, k / 1000 AS level, units AS order_quantity, units * cost AS order_value FROM needs JOIN best USING (k)
