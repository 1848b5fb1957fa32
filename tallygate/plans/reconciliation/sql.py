"""DuckDB reference SQL that computes the expected results of the reconciliation queries."""

from tallygate.plans.sql import BARCODE_COUNTS_CTE, VALID_BARCODES_CTE

INPUT_ROW_COUNTS = """
SELECT 'barcodes' AS table_name, count(*) AS row_count FROM barcodes
UNION ALL
SELECT 'ticket_orders', count(*) FROM ticket_orders
"""

ORDERS_LEFT_JOIN = """
SELECT o.order_id, customer_id, barcode FROM ticket_orders o LEFT JOIN barcodes USING (order_id)
"""

SOLD_BARCODES = """
SELECT order_id, customer_id, barcode FROM ticket_orders JOIN barcodes USING (order_id) WHERE barcode IS NOT NULL
"""

ORDERS_WITHOUT_BARCODES = """
SELECT o.seq AS order_seq, b.seq AS barcode_seq, o.order_id, customer_id, 'Orders without barcodes found' AS rule
FROM ticket_orders o LEFT JOIN barcodes b USING (order_id)
WHERE barcode IS NULL
"""

BARCODES_PER_ORDER = """
SELECT customer_id, o.order_id,
       '[' || string_agg(coalesce(barcode::VARCHAR, 'None'), ', ' ORDER BY b.seq) || ']' AS barcodes
FROM ticket_orders o LEFT JOIN barcodes b USING (order_id)
GROUP BY ALL
"""

VALID_ORDER_LISTS = f"""
WITH {VALID_BARCODES_CTE}
SELECT customer_id, order_id, '[' || string_agg(barcode, ', ' ORDER BY b.seq) || ']' AS barcodes
FROM ticket_orders JOIN valid b USING (order_id)
GROUP BY ALL
"""

ORDER_LISTS_CSV = VALID_ORDER_LISTS

ORDER_LIST_PAGES = f"""
WITH {VALID_BARCODES_CTE}, paged AS (
    SELECT customer_id, order_id, barcode, b.seq,
           (row_number() OVER (PARTITION BY customer_id, order_id ORDER BY b.seq) - 1) // 100 + 1 AS page_no
    FROM ticket_orders JOIN valid b USING (order_id)
)
SELECT customer_id, order_id, page_no, '[' || string_agg(barcode, ', ' ORDER BY seq) || ']' AS barcodes
FROM paged
GROUP BY ALL
"""

_BARCODE_RECORD = """
'"barcode": ' || coalesce(barcode::VARCHAR, 'None') || ', "order_id": ' || coalesce(order_id::VARCHAR, 'None')
"""

BARCODE_RECORDS = f"SELECT seq, {_BARCODE_RECORD} AS record FROM barcodes"

BARCODES_PER_CUSTOMER = """
SELECT customer_id, count(barcode) AS total_barcodes
FROM ticket_orders LEFT JOIN barcodes USING (order_id)
GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY total_barcodes DESC, customer_id NULLS LAST))::INT AS place, *
FROM ({BARCODES_PER_CUSTOMER})
WHERE total_barcodes > 0
QUALIFY place <= 5
"""

UNUSED_BARCODE_COUNT = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT count(*) AS unused_barcodes, count(*) FILTER (copies = 1) AS unused_after_validation
FROM counted WHERE order_id IS NULL
"""

RECONCILE_RUN_REPORT = f"""
WITH {BARCODE_COUNTS_CTE},
policies AS (SELECT unnest(['report', 'drop']) AS policy),
kept AS (SELECT 'report' AS policy, * FROM counted UNION ALL SELECT 'drop', * FROM counted WHERE copies = 1),
merged AS (
    SELECT o.policy, o.order_id, customer_id, barcode
    FROM (SELECT *, unnest(['report', 'drop']) AS policy FROM ticket_orders) o
    LEFT JOIN kept USING (policy, order_id)
),
totals AS (
    SELECT policy,
           (SELECT count(*) FROM barcodes) AS barcode_rows,
           (SELECT count(*) FROM ticket_orders) AS order_rows,
           (SELECT count(*) FROM counted WHERE copies > 1) AS duplicate_rows,
           (SELECT count(*) FROM merged WHERE policy = p.policy AND barcode IS NULL) AS rejected_order_rows,
           (SELECT count(barcode) FROM merged WHERE policy = p.policy) AS sold_rows,
           (SELECT count(DISTINCT (customer_id, order_id)) FROM merged
            WHERE policy = p.policy AND barcode IS NOT NULL) AS order_lists,
           (SELECT count(*) FROM kept WHERE policy = p.policy AND order_id IS NULL) AS unused_barcodes
    FROM policies p
),
ranked AS (
    SELECT policy, customer_id, count(*) AS amount,
           row_number() OVER (PARTITION BY policy ORDER BY count(*) DESC, customer_id NULLS LAST) AS place
    FROM merged WHERE barcode IS NOT NULL GROUP BY policy, customer_id
)
SELECT policy, figure, NULL::BIGINT AS customer_id, amount
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (policy)) INTO NAME figure VALUE amount)
UNION ALL
SELECT policy, 'top_' || place, customer_id, amount FROM ranked WHERE place <= 5
"""

REJECT_TABLE_WRITE = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT 'Duplicate barcodes found' AS rule, {_BARCODE_RECORD} AS record FROM counted WHERE copies > 1
UNION ALL
SELECT rule, '"order_id": ' || coalesce(order_id::VARCHAR, 'None')
             || ', "customer_id": ' || coalesce(customer_id::VARCHAR, 'None') || ', "barcode": None'
FROM ({ORDERS_WITHOUT_BARCODES})
"""

RECONCILE_BACKFILL_WITH_RESTART = f"""
WITH {VALID_BARCODES_CTE}
SELECT date_trunc('month', o.received_at)::DATE AS order_month, customer_id, order_id, count(*) AS tickets,
       '[' || string_agg(barcode, ', ' ORDER BY b.seq) || ']' AS barcodes
FROM ticket_orders o JOIN valid b USING (order_id)
GROUP BY ALL
"""
