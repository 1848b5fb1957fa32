"""Common table expressions shared by the DuckDB reference SQL of several packages."""

VALID_BARCODES_CTE = """valid AS (
    SELECT * FROM barcodes WHERE barcode IS NOT NULL QUALIFY count(*) OVER (PARTITION BY barcode) = 1
)"""

VALID_ORDERS_CTE = """valid_orders AS (
    SELECT * FROM ticket_orders WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)"""

BARCODE_COUNTS_CTE = """counted AS (
    SELECT *, count(*) OVER (PARTITION BY barcode) AS copies FROM barcodes
)"""

LATEST_BARCODE_CHANGES_CTE = """latest_barcode_changes AS (
    SELECT * FROM barcode_changes WHERE barcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY changed_at DESC, change_id DESC) = 1
)"""

LATEST_ORDER_CHANGES_CTE = """latest_order_changes AS (
    SELECT * FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CORRECTED_BARCODES_CTE = f"""{VALID_BARCODES_CTE}, {LATEST_BARCODE_CHANGES_CTE}, corrected_barcodes AS (
    SELECT barcode, order_id, NULL::BIGINT AS last_change_id
    FROM valid ANTI JOIN latest_barcode_changes USING (barcode)
    UNION ALL
    SELECT barcode, order_id, change_id FROM latest_barcode_changes WHERE NOT is_deleted
)"""
