-- Current status per order from its status history.
WITH s AS (SELECT * FROM order_status WHERE status_id IS NOT NULL AND order_id IS NOT NULL),
r AS (
    SELECT order_id, status_id, changed_at,
           row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, status_id DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS n_rows
    FROM s
)
SELECT order_id, status_id, changed_at, status_id IN (1, 3, 4, 5, 6) AS sold, CAST(n_rows AS BIGINT) AS n_rows
FROM r WHERE rn = 1
