-- Each count that starts a stretch, the next count with stock, and the order lines before and within.
WITH counts AS (
    SELECT sku_id, read_at, first(stock ORDER BY reading_id DESC, stock) AS stock
    FROM stock_readings WHERE stock IS NOT NULL GROUP BY sku_id, read_at
), starts AS (
    SELECT sku_id, read_at AS started_at FROM counts
    QUALIFY stock <= 0 AND coalesce(lag(stock) OVER (PARTITION BY sku_id ORDER BY read_at), 1) > 0
), ends AS (
    SELECT sku_id, started_at, min(read_at) AS next FROM starts LEFT JOIN counts USING (sku_id)
    WHERE stock > 0 AND read_at > started_at GROUP BY sku_id, started_at
), stretches AS (
    SELECT sku_id, started_at, coalesce(next, (SELECT max(read_at) FROM counts)) AS ended_at, next IS NULL AS still_out
    FROM starts LEFT JOIN ends USING (sku_id, started_at)
), sales AS (
    SELECT s.sku_id, started_at, ended_at, still_out,
           coalesce(sum(qty) FILTER (l."timestamp" >= CAST(started_at AS DATE) - 60 AND l."timestamp" < CAST(started_at AS DATE)), 0) AS usual,
           coalesce(sum(qty) FILTER (l."timestamp" >= started_at AND l."timestamp" < ended_at), 0) AS sold,
           first(price ORDER BY l."timestamp" DESC, price DESC) FILTER (
               l."timestamp" < started_at AND price IS NOT NULL AND lower(CAST(price AS VARCHAR)) NOT IN ('nan', '-nan')) AS price
    FROM stretches s LEFT JOIN order_lines l ON l.sku_id = s.sku_id GROUP BY ALL
), expected AS (SELECT *, usual / 60 * (epoch_us(ended_at) - epoch_us(started_at)) / 86400e6 AS expected FROM sales)
SELECT sku_id, started_at, ended_at, still_out, expected, CAST(sold AS BIGINT) AS sold,
       greatest(expected - sold, 0) * price AS missed_profit FROM expected
