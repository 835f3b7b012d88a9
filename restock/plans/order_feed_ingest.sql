-- Parsed order lines of the CSV export rows: one per (file_name, line_no) that passes every rule.
WITH raw AS (
    SELECT * FROM order_feed
    WHERE NOT COALESCE(trim(order_id) = 'order_id' AND trim("timestamp") = 'timestamp' AND trim(sku_id) = 'sku_id'
                       AND trim(sku) = 'sku' AND trim(price) = 'price' AND trim(qty) = 'qty', false)
),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn FROM raw) WHERE rn = 1),
t AS (
    SELECT file_name, line_no, trim(order_id) AS o, trim("timestamp") AS ts, trim(sku_id) AS s,
           CASE WHEN sku = '' THEN NULL ELSE sku END AS sku, trim(price) AS p, trim(qty) AS q
    FROM d
),
p AS (
    SELECT file_name, line_no,
           (o IS NULL OR o = '') AS no_order,
           CASE WHEN regexp_matches(o, '^[+-]?\d+$') AND length(regexp_replace(o, '^[+-]', '')) <= 18
                THEN CAST(o AS BIGINT) END AS order_id,
           CASE
          WHEN regexp_matches(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '') AS INTEGER), 0)) AS TIMESTAMP)
          WHEN regexp_matches(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '') AS INTEGER), 0)) AS TIMESTAMP)
          WHEN regexp_matches(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 3), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 1), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 5), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{1,2})-(\d{1,2})-(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$', 6), '') AS INTEGER), 0)) AS TIMESTAMP)
          WHEN regexp_matches(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$') THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 1), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 3), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 5), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$', 6), '') AS INTEGER), 0)) AS TIMESTAMP)
           END AS "timestamp",
           CASE WHEN regexp_matches(s, '^[+-]?\d+$') AND length(regexp_replace(s, '^[+-]', '')) <= 18
                THEN CAST(s AS BIGINT) END AS sku_id,
           sku,
           CASE WHEN regexp_matches(p, '^[+-]?(\d+([.,]\d*)?|[.,]\d+)$') THEN CAST(replace(p, ',', '.') AS DOUBLE) END AS price,
           CASE WHEN regexp_matches(q, '^[+-]?\d+(\.0+)?$') AND length(regexp_replace(regexp_replace(q, '\.0+$', ''), '^[+-]', '')) <= 18
                THEN CAST(regexp_replace(q, '\.0+$', '') AS BIGINT) END AS qty
    FROM t
)
SELECT file_name, line_no, CASE WHEN no_order THEN NULL ELSE order_id END AS order_id, "timestamp", sku_id, sku, price, qty
FROM p
WHERE "timestamp" IS NOT NULL AND (no_order OR order_id IS NOT NULL) AND sku_id IS NOT NULL
      AND price IS NOT NULL AND qty IS NOT NULL
