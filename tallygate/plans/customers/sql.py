"""Expected results of the customer queries, in DuckDB SQL."""

DUPLICATE_CUSTOMER_NAMES = r"""
WITH accounts AS (
    SELECT customer_id, trim(regexp_replace(lower(customer_name), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS name_key,
           count(barcode) AS tickets
    FROM ticket_customers LEFT JOIN ticket_orders USING (customer_id) LEFT JOIN barcodes USING (order_id)
    GROUP BY ALL
)
SELECT customer_id, name_key, count(*) OVER same_name AS account_count,
       min(customer_id) OVER same_name AS first_customer_id, tickets,
       (sum(tickets) OVER same_name)::BIGINT AS name_tickets
FROM accounts WHERE name_key <> ''
WINDOW same_name AS (PARTITION BY name_key)
QUALIFY account_count > 1
"""
