-- Revenue and missed profit per product over Monday 7-day median forecasts.
WITH daily AS (SELECT sku_id, CAST("timestamp" AS DATE) AS d, SUM(qty) AS u FROM order_lines
           WHERE "timestamp" IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL),
mondays AS (SELECT sku_id, day, CASE WHEN lower(CAST(pred_7d_q50 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pred_7d_q50 END AS forecast
            FROM forecast_upload WHERE dayofweek(day) = 1),
keys AS (SELECT DISTINCT sku_id, day FROM mondays),
sales AS (SELECT k.sku_id, k.day, COALESCE(SUM(d.u), 0) AS sales FROM keys k
          LEFT JOIN daily d ON d.sku_id = k.sku_id AND d.d > k.day AND d.d <= k.day + 7 GROUP BY ALL),
priced AS (SELECT sku_id, "timestamp" AS ts, price FROM order_lines
           WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT lower(CAST(price AS VARCHAR)) IN ('nan', '-nan')),
price AS (SELECT sku_id, day, price FROM (
    SELECT k.sku_id, k.day, p.price, row_number() OVER (PARTITION BY k.sku_id, k.day ORDER BY p.ts DESC, p.price DESC) AS rn
    FROM keys k JOIN priced p ON p.sku_id = k.sku_id AND CAST(p.ts AS DATE) <= k.day) WHERE rn = 1),
rows_ AS (SELECT m.sku_id, m.day, CAST(m.day + CAST(6 - ((dayofweek(m.day) + 6) % 7) AS INTEGER) AS DATE) AS week_end,
                 s.sales, m.forecast, p.price, s.sales * p.price AS revenue,
                 COALESCE(greatest(m.forecast - s.sales, 0), 0) * p.price AS missed
          FROM mondays m JOIN sales s USING (sku_id, day) JOIN price p USING (sku_id, day))
SELECT sku_id, CAST(SUM(revenue) AS DOUBLE) AS revenue, CAST(SUM(missed) AS DOUBLE) AS missed_profits,
       CAST(count(*) AS BIGINT) AS n_weeks FROM rows_ GROUP BY sku_id
