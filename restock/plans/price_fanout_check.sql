-- Products with more than one (name, price) pair.
WITH e AS (
    SELECT DISTINCT sku_id, sku, CASE WHEN lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price END AS price
    FROM order_lines WHERE sku_id IS NOT NULL
)
SELECT sku_id, CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(DISTINCT sku) AS BIGINT) AS n_names,
       CAST(count(DISTINCT price) AS BIGINT) AS n_prices
FROM e GROUP BY sku_id HAVING count(*) > 1
