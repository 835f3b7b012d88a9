-- Week by week: raise stock to the forecast, take out the week's demand, carry the rest over.
WITH RECURSIVE lines AS (
    SELECT sku_id, CAST(date_trunc('week', "timestamp") AS DATE) AS monday, qty FROM order_lines
    WHERE sku_id IS NOT NULL AND "timestamp" IS NOT NULL
), weeks AS (
    SELECT CAST(unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS DATE) AS monday FROM lines
), demands AS (
    SELECT s.sku_id, w.monday, greatest(coalesce(sum(qty), 0), 0) AS units
    FROM (SELECT DISTINCT sku_id FROM lines) s CROSS JOIN weeks w LEFT JOIN lines l ON l.sku_id = s.sku_id AND l.monday = w.monday
    GROUP BY s.sku_id, w.monday
), seen AS (
    SELECT sku_id, monday, units, row_number() OVER (PARTITION BY sku_id ORDER BY monday) - 11 AS n,
           list_sort(list(units) OVER (PARTITION BY sku_id ORDER BY monday ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)) AS before
    FROM demands
), plan AS (
    SELECT sku_id, quantile, n, CAST(units AS BIGINT) AS units, CAST(before[place] AS BIGINT) AS forecast
    FROM seen, (VALUES (0.1, 2), (0.5, 6), (0.9, 10)) AS places(quantile, place) WHERE n >= 1
), replay AS (
    SELECT sku_id, quantile, CAST(0 AS BIGINT) AS n, CAST(0 AS BIGINT) AS units, CAST(0 AS BIGINT) AS bought,
           CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS stock
    FROM plan WHERE n = 1
    UNION ALL
    SELECT p.sku_id, p.quantile, p.n, p.units, greatest(forecast - stock, 0), greatest(p.units - greatest(stock, forecast), 0),
           greatest(greatest(stock, forecast) - p.units, 0)
    FROM replay r JOIN plan p ON p.sku_id = r.sku_id AND p.quantile = r.quantile AND p.n = r.n + 1
)
SELECT sku_id, CAST(quantile AS DOUBLE) AS quantile, CAST(sum(units) AS BIGINT) AS demand, CAST(sum(bought) AS BIGINT) AS bought,
       CAST(sum(lost) AS BIGINT) AS lost, count(*) FILTER (lost > 0) AS weeks_short, avg(stock) AS avg_left
FROM replay WHERE n > 0 GROUP BY sku_id, quantile
