-- Dates with at least one order line.
SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM order_lines WHERE "timestamp" IS NOT NULL
