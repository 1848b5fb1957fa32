"""Expected results of the log queries, in DuckDB SQL."""

ERROR_LOG_IMPORT = r"""
WITH heads AS (
    SELECT seq, log_file, try_strptime(line_text[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           rtrim(regexp_extract(line_text[24:], '(?s)^(?: - [^ ]+){3} - (.*)$', 1), ' ') AS rule
    FROM error_log
    WHERE regexp_matches(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}( - [^ ]+){3} - ')
      AND logged_at IS NOT NULL
)
SELECT l.seq, l.log_file, logged_at, rule,
       try_cast(regexp_extract(line_text, '"barcode": ([^,]+)', 1) AS BIGINT) AS barcode,
       try_cast(regexp_extract(line_text, '"order_id": ([^,]+)', 1) AS BIGINT) AS order_id,
       try_cast(regexp_extract(line_text, '"customer_id": ([^,]+)', 1) AS BIGINT) AS customer_id
FROM error_log l ASOF JOIN heads h ON l.log_file = h.log_file AND l.seq >= h.seq
WHERE CASE rule
    WHEN 'Duplicate barcodes found'
    THEN regexp_full_match(line_text, '"barcode": (None|-?\d{1,18}), "order_id": (None|-?\d{1,18})')
    WHEN 'Orders without barcodes found'
    THEN regexp_full_match(
        line_text, '"order_id": (None|-?\d{1,18}), "customer_id": (None|-?\d{1,18}), "barcode": None')
END
"""

RECURRING_REJECTS = f"""
SELECT order_id, count(*) AS times_logged, count(DISTINCT logged_at::DATE) AS days_logged,
       min(logged_at)::DATE AS first_day, max(logged_at)::DATE AS last_day,
       NOT EXISTS (FROM barcodes b WHERE b.order_id = r.order_id AND b.barcode IS NOT NULL) AS still_open
FROM ({ERROR_LOG_IMPORT}) r
WHERE rule = 'Orders without barcodes found' AND order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT logged_at::DATE) > 1
"""
