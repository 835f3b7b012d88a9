WITH counted AS (
    SELECT *, CAST(read_at AS DATE) AS day FROM stock_readings WHERE stock IS NOT NULL
), span AS (SELECT sku_id, min(day) AS since, (SELECT max(day) FROM counted) AS until FROM counted GROUP BY sku_id),
days AS (SELECT sku_id, CAST(unnest(generate_series(since, until, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
stocks AS (
    SELECT days.sku_id, days.day,
           greatest(first(stock ORDER BY read_at DESC, reading_id DESC, stock), 0) AS stock
    FROM days JOIN counted ON counted.sku_id = days.sku_id AND counted.day <= days.day
    GROUP BY days.sku_id, days.day
), held AS (SELECT sku_id, count(*) AS n_days, avg(stock) AS avg_stock FROM stocks GROUP BY sku_id),
sold AS (
    SELECT sku_id, sum(qty) AS units FROM order_lines JOIN span USING (sku_id)
    WHERE CAST("timestamp" AS DATE) BETWEEN since AND until GROUP BY sku_id
)
SELECT sku_id, n_days, avg_stock, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CASE WHEN units > 0 THEN avg_stock * n_days / units END AS days_to_sell
FROM held LEFT JOIN sold USING (sku_id)
