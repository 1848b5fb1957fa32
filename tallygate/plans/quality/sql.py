"""Expected results of the quality queries, in DuckDB SQL."""

from tallygate.plans.sql import BARCODE_COUNTS_CTE

DUPLICATE_BARCODE_ROWS = f"WITH {BARCODE_COUNTS_CTE} SELECT seq, barcode, order_id FROM counted WHERE copies > 1"

UNIQUE_BARCODE_ROWS = f"WITH {BARCODE_COUNTS_CTE} SELECT seq, barcode, order_id FROM counted WHERE copies = 1"

UNUSED_BARCODE_ROWS = (
    "SELECT seq, barcode, order_id FROM barcodes WHERE order_id IS NULL"
)

ASSIGNED_BARCODE_ROWS = (
    "SELECT seq, barcode, order_id FROM barcodes WHERE order_id IS NOT NULL"
)

VALIDATE_UNIQUE_BARCODES = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT seq, barcode, order_id, copies, CASE WHEN copies > 1 THEN 'Duplicate barcodes found' END AS rule
FROM counted
"""

_VALIDATION_SUMMARY = """
SELECT count(*) FILTER (rejected) = 0 AS is_valid, count(*) AS total_rows,
       count(*) FILTER (rejected) AS rejected_rows, count(*) FILTER (NOT rejected) AS clean_rows
"""

UNIQUENESS_VERDICT = f"WITH {BARCODE_COUNTS_CTE} {_VALIDATION_SUMMARY} FROM (SELECT copies > 1 AS rejected FROM counted)"

COMPLETENESS_VERDICT = f"""
{_VALIDATION_SUMMARY} FROM (SELECT barcode IS NULL AS rejected FROM ticket_orders LEFT JOIN barcodes USING (order_id))
"""

VIOLATION_FLAGS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) > count({column}) AS has_null, count(*) > count(DISTINCT [{column}]) AS has_duplicate
    FROM {table}
    """
    for table, column in (
        ("barcodes", "barcode"),
        ("barcodes", "order_id"),
        ("ticket_orders", "order_id"),
        ("ticket_orders", "customer_id"),
    )
)

KEY_AUDIT = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, seq, 'null_key' AS violation, {primary_key} AS bad_value
    FROM {table} WHERE {primary_key} IS NULL
    UNION ALL
    SELECT '{table}', seq, 'repeated_key', {primary_key}
    FROM {table} WHERE {primary_key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {primary_key}) > 1
    UNION ALL
    SELECT '{table}', seq, 'missing_parent', {foreign_key}
    FROM {table} ANTI JOIN {parent} USING ({foreign_key}) WHERE {foreign_key} IS NOT NULL
    """
    for table, primary_key, foreign_key, parent in (
        ("ticket_orders", "order_id", "customer_id", "ticket_customers"),
        ("barcodes", "barcode", "order_id", "ticket_orders"),
    )
)

RELATIONAL_STORE_LOAD = """
WITH judged_orders AS (
    SELECT seq, order_id, customer_id,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_key'
                WHEN customer_id IS NOT NULL
                     AND customer_id NOT IN (SELECT customer_id FROM ticket_customers) THEN 'missing_parent'
                ELSE 'loaded' END AS outcome
    FROM ticket_orders
)
SELECT 'ticket_customers' AS table_name, customer_id AS row_id, customer_id AS key_value,
       NULL::BIGINT AS parent_key, 'loaded' AS outcome
FROM ticket_customers
UNION ALL
SELECT 'ticket_orders', * FROM judged_orders
UNION ALL
SELECT 'barcodes', seq, barcode, order_id,
       CASE WHEN barcode IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY barcode) > 1 THEN 'repeated_key'
            WHEN order_id IS NOT NULL
                 AND order_id NOT IN (SELECT order_id FROM judged_orders WHERE outcome = 'loaded')
                 THEN 'missing_parent'
            ELSE 'loaded' END
FROM barcodes
"""

BARCODE_LEDGER = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT date_trunc('month', received_at)::DATE AS received_month,
       CASE WHEN barcode IS NULL THEN 'no_barcode' WHEN copies > 1 THEN 'duplicate'
            WHEN order_id IS NULL THEN 'unused' WHEN order_rows IS NULL THEN 'unknown_order'
            WHEN order_rows > 1 THEN 'repeated_order' ELSE 'sold' END AS fate,
       count(*) AS barcode_rows, count(DISTINCT barcode) AS distinct_barcodes,
       count(DISTINCT order_id) AS distinct_orders
FROM counted LEFT JOIN (SELECT order_id, count(*) AS order_rows FROM ticket_orders GROUP BY ALL) USING (order_id)
GROUP BY ALL
"""

DAILY_QUALITY_SCORECARD = f"""
WITH {BARCODE_COUNTS_CTE}, arrivals AS (
    SELECT received_at, true AS is_barcode, copies > 1 AS is_faulty FROM counted
    UNION ALL
    SELECT received_at, false, NOT EXISTS (FROM barcodes b WHERE b.order_id = o.order_id AND barcode IS NOT NULL)
    FROM ticket_orders o
), daily AS (
    SELECT received_at::DATE AS received_day,
           count(*) FILTER (is_barcode) AS barcode_rows,
           count(*) FILTER (is_barcode AND is_faulty) AS duplicate_rows,
           count(*) FILTER (NOT is_barcode) AS order_rows,
           count(*) FILTER (NOT is_barcode AND is_faulty) AS bare_order_rows
    FROM arrivals GROUP BY ALL
)
SELECT *,
       coalesce(duplicate_rows * sum(barcode_rows) OVER week > 2 * barcode_rows * sum(duplicate_rows) OVER week,
                false) AS duplicate_alert,
       coalesce(bare_order_rows * sum(order_rows) OVER week > 2 * order_rows * sum(bare_order_rows) OVER week,
                false) AS bare_order_alert
FROM daily
WINDOW week AS (ORDER BY received_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

DUPLICATE_BARCODE_KINDS = """
WITH repeated AS (
    SELECT barcode, count(*) AS copies, count(*) FILTER (order_id IS NULL) AS unused_copies,
           count(DISTINCT order_id) AS order_count
    FROM barcodes WHERE barcode IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), holders AS (
    SELECT barcode, count(DISTINCT customer_id) AS customer_count
    FROM barcodes LEFT JOIN ticket_orders USING (order_id) GROUP BY ALL
)
SELECT *, CASE WHEN order_count > 1 AND customer_count > 1 THEN 'several_customers'
               WHEN order_count > 1 THEN 'several_orders'
               WHEN order_count = 1 AND unused_copies > 0 THEN 'sold_and_unused'
               ELSE 'sent_again' END AS kind
FROM repeated JOIN holders USING (barcode)
"""

DUPLICATE_POLICY_IMPACT = f"""
WITH {BARCODE_COUNTS_CTE}, buyers AS (
    SELECT customer_id, count(*) AS tickets_report, count(*) FILTER (copies = 1) AS tickets_drop,
           count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (copies = 1) AS orders_lost
    FROM ticket_orders JOIN counted USING (order_id) WHERE barcode IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY tickets_report DESC) AS rank_report,
       rank() OVER (ORDER BY tickets_drop DESC) AS rank_drop
FROM buyers
"""

FIRST_CLAIM_RESOLUTION = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT seq, barcode, order_id, row_number() OVER claims = 1 AS is_kept,
       first_value(order_id) OVER claims AS winning_order_id
FROM counted
LEFT JOIN (SELECT order_id, min(ordered_at) AS claimed_at FROM ticket_orders GROUP BY ALL) USING (order_id)
WHERE barcode IS NOT NULL AND copies > 1
WINDOW claims AS (PARTITION BY barcode ORDER BY claimed_at NULLS LAST, order_id IS NULL, seq)
"""

ORDER_FULFILMENT_STATUS = f"""
WITH {BARCODE_COUNTS_CTE}
SELECT order_id,
       count(barcode) FILTER (copies = 1) AS valid_rows,
       count(barcode) FILTER (copies > 1) AS duplicate_rows,
       count(seq) - count(barcode) AS null_rows,
       CASE WHEN count(seq) = 0 THEN 'never_issued' WHEN valid_rows = count(seq) THEN 'complete'
            WHEN valid_rows = 0 THEN 'lost' ELSE 'partial' END AS status
FROM (SELECT DISTINCT order_id FROM ticket_orders WHERE order_id IS NOT NULL) LEFT JOIN counted USING (order_id)
GROUP BY order_id
"""

CONTESTED_ORDERS = """
SELECT *, tickets * (order_rows - 1) AS excess_tickets, customer_count > 1 AS is_contested
FROM (
    SELECT order_id, count(*) AS order_rows, count(DISTINCT customer_id) AS customer_count,
           first(customer_id ORDER BY seq) AS first_customer_id, last(customer_id ORDER BY seq) AS last_customer_id,
           (SELECT count(barcode) FROM barcodes b WHERE b.order_id = o.order_id) AS tickets
    FROM ticket_orders o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
)
"""
