"""Expected results of the shared-barcode queries, in DuckDB SQL."""

BARCODE_CONFLICT_GROUPS = """
WITH RECURSIVE shared AS (
    SELECT *, min(order_id) OVER (PARTITION BY barcode) AS hub
    FROM (SELECT DISTINCT barcode, order_id FROM barcodes WHERE barcode IS NOT NULL AND order_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY barcode) > 1
), steps AS (
    SELECT order_id AS here, hub AS there FROM shared UNION SELECT hub, order_id FROM shared
), reach(origin, order_id) AS (
    SELECT here, here FROM steps GROUP BY here HAVING min(there) >= here
    UNION
    SELECT origin, there FROM reach JOIN steps ON here = order_id WHERE there > origin
), members AS (
    SELECT order_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT order_id, group_id, group_orders, group_barcodes
FROM members JOIN (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT barcode) AS group_barcodes
    FROM members JOIN shared USING (order_id) GROUP BY ALL
) USING (group_id)
"""

RESELLER_LINK_DISTANCE = """
WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT DISTINCT customer_id, barcode FROM ticket_orders JOIN barcodes USING (order_id)
        WHERE customer_id IS NOT NULL AND barcode IS NOT NULL
    ) QUALIFY count(*) OVER (PARTITION BY barcode) BETWEEN 2 AND 10
), reached(customer_id, hops, nearest_reseller_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM reseller_labels WHERE is_reseller
    UNION ALL
    SELECT there.customer_id, min(hops) + 1, min(nearest_reseller_id)
    FROM reached JOIN holdings here USING (customer_id) JOIN holdings there USING (barcode)
    WHERE there.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY there.customer_id
)
SELECT * FROM reached
"""
