"""Expected results of the correction queries, in DuckDB SQL."""

from tallygate.plans.sql import (
    CORRECTED_BARCODES_CTE,
    LATEST_ORDER_CHANGES_CTE,
    VALID_BARCODES_CTE,
    VALID_ORDERS_CTE,
)

_ORDER_STATES = f"""{VALID_ORDERS_CTE}, {LATEST_ORDER_CHANGES_CTE}, order_states AS (
    SELECT order_id, customer_id, false AS is_deleted FROM valid_orders ANTI JOIN latest_order_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, is_deleted FROM latest_order_changes
)"""

BARCODE_UPSERT = f"WITH {CORRECTED_BARCODES_CTE} SELECT * FROM corrected_barcodes"

ORDER_UPSERT_WITH_RELEASE = f"""
WITH {VALID_BARCODES_CTE}, {_ORDER_STATES}
SELECT barcode,
       CASE WHEN b.order_id IS NULL THEN 'unused' WHEN is_deleted THEN 'released'
            WHEN o.order_id IS NOT NULL THEN 'sold' ELSE 'unknown_order' END AS status,
       CASE WHEN status <> 'released' THEN b.order_id END AS order_id,
       CASE WHEN status = 'sold' THEN customer_id END AS customer_id,
       CASE WHEN status = 'released' THEN b.order_id END AS released_from
FROM valid b LEFT JOIN order_states o USING (order_id)
"""

ORDER_LIST_REFRESH = f"""
WITH {CORRECTED_BARCODES_CTE}, {_ORDER_STATES}, old_lists AS (
    SELECT order_id, customer_id AS old_customer_id, list(barcode ORDER BY barcode)::VARCHAR AS old_barcodes
    FROM valid_orders JOIN valid USING (order_id) GROUP BY ALL
), new_lists AS (
    SELECT order_id, customer_id AS new_customer_id, list(barcode ORDER BY barcode)::VARCHAR AS new_barcodes
    FROM order_states JOIN corrected_barcodes USING (order_id) WHERE NOT is_deleted GROUP BY ALL
)
SELECT order_id,
       CASE WHEN old_barcodes IS NULL THEN 'added' WHEN new_barcodes IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_customer_id, new_customer_id, old_barcodes, new_barcodes
FROM old_lists FULL JOIN new_lists USING (order_id)
WHERE old_barcodes IS DISTINCT FROM new_barcodes OR old_customer_id IS DISTINCT FROM new_customer_id
"""

BARCODE_ASSIGNMENT_HISTORY = f"""
WITH {VALID_BARCODES_CTE}, events AS (
    SELECT DISTINCT barcode, changed_at, change_id, if(is_deleted, [], [order_id]) AS state
    FROM barcode_changes WHERE barcode IS NOT NULL
    UNION ALL
    SELECT barcode, NULL, NULL, [order_id] FROM valid
), starts AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY barcode ORDER BY changed_at NULLS FIRST, change_id)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY barcode ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM starts
)
SELECT barcode, row_number() OVER (PARTITION BY barcode ORDER BY changed_at NULLS FIRST, change_id) AS version_no,
       state[1] AS order_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE len(state) = 1
"""

HOLDER_AT_ASSIGNMENT = f"""
WITH {VALID_ORDERS_CTE}
SELECT b.change_id, b.barcode, b.order_id, b.changed_at,
       CASE WHEN c.is_deleted THEN 'cancelled' WHEN NOT c.is_deleted THEN 'changed'
            WHEN o.order_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS order_state,
       CASE order_state WHEN 'changed' THEN c.customer_id WHEN 'original' THEN o.customer_id END AS customer_id
FROM barcode_changes b
LEFT JOIN order_changes c ON c.order_id = b.order_id AND c.changed_at <= b.changed_at
LEFT JOIN valid_orders o ON o.order_id = b.order_id
WHERE NOT b.is_deleted AND b.barcode IS NOT NULL AND b.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.change_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
"""

DAILY_UNUSED_STOCK = f"""
WITH {VALID_BARCODES_CTE}, days AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS stock_day
    FROM (SELECT received_at AS moment FROM barcodes UNION ALL SELECT changed_at FROM barcode_changes)
), spans AS (
    SELECT order_id, changed_at::DATE AS since,
           lead(changed_at::DATE) OVER (PARTITION BY barcode ORDER BY changed_at, change_id) AS until
    FROM barcode_changes WHERE barcode IS NOT NULL QUALIFY NOT is_deleted
    UNION ALL
    SELECT order_id, received_at::DATE, (SELECT min(changed_at)::DATE FROM barcode_changes WHERE barcode = v.barcode)
    FROM valid v
), counts AS (
    SELECT stock_day, count(since) - count(order_id) AS unused_barcodes, count(order_id) AS assigned_barcodes
    FROM days LEFT JOIN spans ON since <= stock_day AND stock_day < coalesce(until, 'infinity') GROUP BY ALL
)
SELECT *, unused_barcodes - lag(unused_barcodes, 1, 0) OVER (ORDER BY stock_day) AS unused_change FROM counts
"""
