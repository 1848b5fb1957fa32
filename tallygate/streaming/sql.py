"""Expected final results of the streaming queries, in DuckDB SQL."""

from tallygate.plans.sql import CORRECTED_BARCODES_CTE, VALID_BARCODES_CTE

STREAM_RECONCILE_ORDER_LISTS = f"""
WITH {VALID_BARCODES_CTE}
SELECT customer_id, order_id, if(count(barcode) > 0, 'ready', 'waiting') AS status, count(barcode) AS tickets,
       '[' || string_agg(barcode, ', ' ORDER BY b.seq) || ']' AS barcodes
FROM ticket_orders LEFT JOIN valid b USING (order_id) WHERE order_id IS NOT NULL
GROUP BY customer_id, order_id
"""

STREAM_CSV_DROP_INGEST = r"""
WITH deliveries AS (
    SELECT first(drop_id ORDER BY delivered_at, drop_id) AS drop_id, min(delivered_at) AS first_delivered_at,
           max(delivered_at) AS last_delivered_at, count(*) AS copies,
           [len([line FOR line IN regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n')
                 IF line <> ''][2:])
            FOR text IN [barcodes_csv, orders_csv]] AS sizes
    FROM csv_drops GROUP BY barcodes_csv, orders_csv
)
SELECT * EXCLUDE (sizes), sizes[1] AS barcode_lines, sizes[2] AS order_lines FROM deliveries
"""

STREAM_DUPLICATE_ALERTS = """
SELECT barcode, count(*) OVER (PARTITION BY barcode) AS copies, lag(seq) OVER sightings AS first_seq,
       seq AS second_seq, lag(order_id) OVER sightings AS first_order_id, order_id AS second_order_id,
       greatest(received_at, lag(received_at) OVER sightings) AS detected_at
FROM barcodes WHERE barcode IS NOT NULL
WINDOW sightings AS (PARTITION BY barcode ORDER BY seq)
QUALIFY row_number() OVER sightings = 2
"""

STREAM_OVERDUE_ORDERS = """
SELECT o.seq, order_id, customer_id, ordered_at, min(issued_at) FILTER (barcode IS NOT NULL) AS first_issued_at,
       if(first_issued_at IS NULL, 'missing', 'late') AS status
FROM ticket_orders o LEFT JOIN barcodes USING (order_id)
WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING first_issued_at IS NULL OR first_issued_at > ordered_at + INTERVAL 1 HOUR
"""

STREAM_TOP_CUSTOMERS = """
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, customer_id NULLS LAST))::INT AS place,
       customer_id, count(*) AS total_barcodes
FROM (
    SELECT customer_id, ordered_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM ticket_orders JOIN barcodes USING (order_id) WHERE barcode IS NOT NULL AND ordered_at IS NOT NULL
)
GROUP BY window_start, customer_id QUALIFY place <= 5
"""

STREAM_HOURLY_BARCODE_COUNTS = """
SELECT date_trunc('hour', issued_at) AS hour_start, count(order_id) FILTER (NOT is_late) AS sold_rows,
       count(*) FILTER (NOT is_late AND order_id IS NULL) AS unused_rows, count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, received_at > issued_at + INTERVAL 24 HOURS AS is_late FROM barcodes WHERE issued_at IS NOT NULL)
GROUP BY ALL
"""

STREAM_ORDER_BURSTS = """
WITH placed AS (
    SELECT DISTINCT customer_id, order_id, ordered_at FROM ticket_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL
), gaps AS (
    SELECT *, ordered_at - lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS gap FROM placed
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS run
    FROM gaps
)
SELECT customer_id, min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
       count(DISTINCT order_id) AS order_count
FROM runs GROUP BY customer_id, run HAVING order_count >= 3
"""

STREAM_STOCK_AND_ORDER_COUNTS = f"""
WITH {CORRECTED_BARCODES_CTE}
SELECT order_id, count(*) FILTER (at_start) AS starting_barcodes, count(*) FILTER (NOT at_start) AS current_barcodes
FROM (SELECT order_id, true AS at_start FROM valid UNION ALL SELECT order_id, false FROM corrected_barcodes)
GROUP BY ALL
"""
