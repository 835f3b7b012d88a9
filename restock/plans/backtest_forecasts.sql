-- Forecasts at every Monday from what was loaded by then: the last H days' units plus a quantile of their past change.
WITH l AS (
    SELECT sku_id, CAST(timestamp AS DATE) AS day, CAST(loaded_at AS DATE) AS loaded, coalesce(qty, 0) AS qty
    FROM order_lines WHERE sku_id IS NOT NULL AND timestamp IS NOT NULL
),
o AS (
    SELECT origin, min(l.day) AS first_day
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS origin FROM l)
    JOIN l ON l.loaded <= origin AND l.day <= origin
    WHERE isodow(origin) = 1 GROUP BY origin
),
p AS (SELECT DISTINCT origin, first_day, sku_id FROM o JOIN l ON l.loaded <= origin AND l.day <= origin),
d AS (
    SELECT p.origin, p.first_day, p.sku_id, g.day, coalesce(s.qty, 0) AS qty
    FROM p CROSS JOIN LATERAL (SELECT unnest(generate_series(p.first_day, p.origin, INTERVAL 1 DAY))::DATE AS day) g
    LEFT JOIN (SELECT origin, sku_id, day, sum(qty) AS qty FROM o JOIN l ON l.loaded <= origin AND l.day <= origin
               GROUP BY ALL) s ON s.origin = p.origin AND s.sku_id = p.sku_id AND s.day = g.day
),
w AS (
    SELECT *, sum(qty) OVER (k ROWS 6 PRECEDING) AS b7, sum(qty) OVER (k ROWS 13 PRECEDING) AS b14,
           sum(qty) OVER (k ROWS 20 PRECEDING) AS b21,
           sum(qty) OVER (k ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS n7,
           sum(qty) OVER (k ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS n14,
           sum(qty) OVER (k ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) AS n21
    FROM d WINDOW k AS (PARTITION BY origin, sku_id ORDER BY day)
),
f AS (
    SELECT origin, sku_id, quantile_cont(n7 - b7, [0.1, 0.5, 0.9]) AS q7, quantile_cont(n14 - b14, [0.1, 0.5, 0.9]) AS q14,
           quantile_cont(n21 - b21, [0.1, 0.5, 0.9]) AS q21
    FROM w WHERE day >= first_day + 20 AND day <= origin - 21 GROUP BY origin, sku_id
)
SELECT sku_id, origin AS day,
       b7 + q7[1] AS pred_7d_q10, b14 + q14[1] AS pred_14d_q10, b21 + q21[1] AS pred_21d_q10,
       b7 + q7[2] AS pred_7d_q50, b14 + q14[2] AS pred_14d_q50, b21 + q21[2] AS pred_21d_q50,
       b7 + q7[3] AS pred_7d_q90, b14 + q14[3] AS pred_14d_q90, b21 + q21[3] AS pred_21d_q90
FROM f JOIN w USING (origin, sku_id) WHERE w.day = f.origin
