-- Orders counted more than once or not at all by the status-filtered table.
WITH l AS (SELECT order_id, count(*) AS n_lines FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT order_id, count(*) AS n_status_rows,
             SUM(CASE WHEN status_id IN (1, 3, 4, 5, 6) THEN 1 ELSE 0 END) AS n_sold_rows
      FROM order_status WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT COALESCE(l.order_id, s.order_id) AS order_id, CAST(COALESCE(n_lines, 0) AS BIGINT) AS n_lines,
             CAST(COALESCE(n_status_rows, 0) AS BIGINT) AS n_status_rows, CAST(COALESCE(n_sold_rows, 0) AS BIGINT) AS n_sold_rows
      FROM l FULL OUTER JOIN s ON l.order_id = s.order_id)
SELECT * FROM j
WHERE (n_lines > 0 AND n_sold_rows > 1) OR (n_lines > 0 AND n_status_rows = 0) OR (n_lines = 0 AND n_status_rows > 0)
