"""DuckDB reference SQL that computes the expected results of the stock queries."""

from tallygate.plans.sql import VALID_BARCODES_CTE

ALLOCATE_UNUSED_BARCODES = f"""
WITH {VALID_BARCODES_CTE}, queue AS (
    SELECT order_id, first(customer_id ORDER BY seq) AS customer_id,
           row_number() OVER (ORDER BY min(seq)) AS queue_place
    FROM ticket_orders ANTI JOIN valid USING (order_id) WHERE order_id IS NOT NULL GROUP BY order_id
), stock AS (
    SELECT barcode, row_number() OVER (ORDER BY seq) AS queue_place FROM valid WHERE order_id IS NULL
)
SELECT * FROM queue LEFT JOIN stock USING (queue_place)
"""

UNUSED_BARCODE_RANGES = """
WITH free AS (
    SELECT barcode, barcode::HUGEINT - row_number() OVER (ORDER BY barcode) AS run
    FROM barcodes WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(order_id) = 0
)
SELECT min(barcode) AS first_barcode, max(barcode) AS last_barcode, count(*) AS barcode_count
FROM free GROUP BY run
"""
