"""DuckDB reference SQL that computes the expected results of the sales queries."""

from tallygate.plans.sql import VALID_BARCODES_CTE, VALID_ORDERS_CTE

CUSTOMER_TICKET_RANKING = f"""
WITH {VALID_BARCODES_CTE}, totals AS (
    SELECT customer_id, count(*) AS total_barcodes FROM ticket_orders JOIN valid USING (order_id) GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place, (sum(total_barcodes) OVER ranking)::BIGINT AS running_barcodes,
       running_barcodes / sum(total_barcodes) OVER () AS running_share
FROM totals
WINDOW ranking AS (ORDER BY total_barcodes DESC, customer_id NULLS LAST)
"""

TOP_CUSTOMERS_BY_MONTH = f"""
WITH {VALID_BARCODES_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY total_barcodes DESC, customer_id NULLS LAST) AS place
    FROM (
        SELECT date_trunc('month', ordered_at)::DATE AS order_month, customer_id, count(*) AS total_barcodes
        FROM ticket_orders JOIN valid USING (order_id) WHERE ordered_at IS NOT NULL GROUP BY ALL
    )
)
SELECT r.order_month, r.place, r.customer_id, customer_name, r.total_barcodes, earlier.place AS previous_place
FROM ranked r
LEFT JOIN ticket_customers c ON c.customer_id = r.customer_id
LEFT JOIN ranked earlier
    ON earlier.order_month + INTERVAL 1 MONTH = r.order_month AND earlier.customer_id IS NOT DISTINCT FROM r.customer_id
WHERE r.place <= 5
"""

ORDER_SIZE_DISTRIBUTION = f"""
WITH {VALID_BARCODES_CTE}, sizes AS (
    SELECT order_id, count(DISTINCT barcode) AS order_size
    FROM ticket_orders LEFT JOIN valid USING (order_id) WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_size, count(*) AS order_count, count(*) / (SELECT count(*) FROM sizes) AS order_share,
       sum(order_size) / (SELECT nullif(sum(order_size), 0) FROM sizes) AS ticket_share
FROM sizes GROUP BY order_size
"""

TICKET_SALES_ROLLUP = f"""
WITH {VALID_BARCODES_CTE}, sales AS (
    SELECT order_id, customer_id, ordered_at::DATE AS day, date_trunc('month', ordered_at)::DATE AS month
    FROM ticket_orders JOIN valid USING (order_id)
)
SELECT CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END AS grain,
       coalesce(day, month) AS period_start, count(*) AS tickets,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM sales GROUP BY GROUPING SETS ((day), (month), ())
"""

BARCODE_ISSUE_DELAY = """
WITH waits AS (
    SELECT order_id, min(ordered_at) AS placed_at,
           (epoch_us(min(issued_at) FILTER (barcode IS NOT NULL)) - epoch_us(placed_at)) / 1e6 AS delay
    FROM ticket_orders LEFT JOIN barcodes USING (order_id)
    WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY order_id
), days AS (
    SELECT placed_at::DATE AS order_day, count(*) AS order_count, count(delay) AS served_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM waits GROUP BY ALL
)
SELECT order_day, order_count, served_count, delays[(served_count + 1) // 2] AS median_seconds,
       delays[(95 * served_count + 99) // 100] AS p95_seconds, delays[-1] AS max_seconds
FROM days
"""

DAILY_ORDER_BACKLOG = """
WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE AS report_day
    FROM (SELECT received_at FROM barcodes UNION ALL SELECT received_at FROM ticket_orders)
), stretches AS (
    SELECT o.seq, o.received_at::DATE AS opened,
           coalesce(min(b.received_at::DATE) FILTER (barcode IS NOT NULL), 'infinity') AS cleared
    FROM ticket_orders o LEFT JOIN barcodes b USING (order_id) GROUP BY 1, 2 HAVING opened < cleared
)
SELECT report_day, count(*) FILTER (report_day < cleared) AS waiting_rows,
       count(*) FILTER (report_day = opened) AS opened_rows, count(*) FILTER (report_day = cleared) AS cleared_rows
FROM days LEFT JOIN stretches ON report_day BETWEEN opened AND cleared
GROUP BY ALL
"""

TICKET_HOLDER_TABLE = f"""
WITH {VALID_BARCODES_CTE}, {VALID_ORDERS_CTE}
SELECT barcode, order_id, customer_id, customer_name,
       row_number() OVER (PARTITION BY order_id ORDER BY valid.seq) AS ticket_no,
       count(*) OVER (PARTITION BY order_id) AS order_tickets
FROM valid JOIN valid_orders USING (order_id) LEFT JOIN ticket_customers USING (customer_id)
"""

CUSTOMER_VOUCHER_EXPORT = f"""
WITH {VALID_BARCODES_CTE}, held AS (
    SELECT customer_id, order_id, count(*) AS tickets,
           '{{"order_id":' || order_id || ',"barcodes":[' || string_agg(barcode, ',' ORDER BY seq) || ']}}' AS document,
           (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) - 1) // 100 + 1 AS page_no
    FROM (SELECT DISTINCT customer_id, order_id FROM ticket_orders WHERE customer_id IS NOT NULL)
    JOIN valid USING (order_id)
    GROUP BY customer_id, order_id
)
SELECT customer_id, page_no, customer_name, count(*) AS order_count, sum(tickets)::BIGINT AS tickets,
       '[' || string_agg(document, ',' ORDER BY order_id) || ']' AS orders_json
FROM held LEFT JOIN ticket_customers USING (customer_id)
GROUP BY ALL
"""
