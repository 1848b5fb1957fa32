"""Expected results of the delivery queries, in DuckDB SQL."""

_LINES = r"""
files AS (
    SELECT drop_id, 'barcodes' AS dataset, barcodes_csv AS text FROM csv_drops
    UNION ALL
    SELECT drop_id, 'orders', orders_csv FROM csv_drops
), numbered AS (
    SELECT drop_id, dataset, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (SELECT *, regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM files)
), cut AS (
    SELECT *, row_number() OVER (PARTITION BY drop_id, dataset ORDER BY line_no) = 1 AS is_first,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM numbered WHERE line_text <> ''
), headers AS (
    SELECT drop_id, dataset, fields AS header,
           list_has_all(fields, ['order_id', if(dataset = 'orders', 'customer_id', 'barcode')]) AS has_columns
    FROM cut WHERE is_first AND fields IS NOT NULL
), lines AS (
    SELECT *,
           if(dataset = 'barcodes', nullif(fields[list_position(header, 'barcode')], ''), NULL) AS barcode,
           nullif(fields[list_position(header, 'order_id')], '') AS order_text,
           if(dataset = 'orders', nullif(fields[list_position(header, 'customer_id')], ''), NULL) AS customer_text,
           coalesce(len(fields) = len(header), false) AS is_well_formed,
           CASE WHEN fields IS NULL THEN 'quoting'
                WHEN NOT is_well_formed THEN 'field_count'
                WHEN NOT regexp_full_match(order_text, '-?[0-9]{1,18}')
                  OR NOT regexp_full_match(customer_text, '-?[0-9]{1,18}') THEN 'not_integer' END AS reason
    FROM cut JOIN headers USING (drop_id, dataset) WHERE NOT is_first
), typed AS (
    SELECT drop_id, dataset, line_no, barcode,
           try_cast(order_text AS BIGINT) AS order_id, try_cast(customer_text AS BIGINT) AS customer_id
    FROM lines WHERE has_columns AND reason IS NULL
)"""

_OUTCOMES = f"""{_LINES}, states AS (
    SELECT drop_id, dataset, text IS NULL AS missing, header IS NULL OR faults > 0 AS unreadable, has_columns,
           coalesce(data_lines, 0) AS data_lines, unused
    FROM files LEFT JOIN headers USING (drop_id, dataset) LEFT JOIN (
        SELECT drop_id, dataset, count(*) AS data_lines, count(reason) AS faults,
               count(*) FILTER (order_text IS NULL) AS unused
        FROM lines GROUP BY ALL
    ) USING (drop_id, dataset)
), outcomes AS (
    SELECT drop_id,
           CASE WHEN o.missing THEN 'orders_missing' WHEN b.missing THEN 'barcodes_missing'
                WHEN b.unreadable THEN 'barcodes_unreadable' WHEN b.data_lines = 0 THEN 'barcodes_empty'
                WHEN o.unreadable THEN 'orders_unreadable' WHEN o.data_lines = 0 THEN 'orders_empty'
                WHEN NOT (b.has_columns AND o.has_columns) THEN 'column_missing' ELSE 'ok' END AS outcome,
           if(outcome = 'ok', b.data_lines, NULL) AS barcode_rows,
           if(outcome = 'ok', o.data_lines, NULL) AS order_rows,
           if(outcome = 'ok', b.unused, NULL) AS unused_barcodes
    FROM states b JOIN states o USING (drop_id) WHERE b.dataset = 'barcodes' AND o.dataset = 'orders'
)"""

CSV_READ_BY_HEADER = f"WITH {_LINES} SELECT * FROM typed"

CSV_BAD_LINE_QUARANTINE = f"""
WITH {_LINES} SELECT drop_id, dataset, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL
"""

CSV_DROP_OUTCOMES = f"WITH {_OUTCOMES} SELECT * FROM outcomes"

CSV_SCHEMA_INFERENCE = rf"""
WITH {_LINES}, names AS (
    SELECT drop_id, dataset, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT drop_id, dataset, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM lines WHERE is_well_formed
)
SELECT drop_id, dataset, names.column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) FILTER (cell <> '') THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) FILTER (cell <> '') THEN 'boolean'
            ELSE 'string' END AS column_type,
       count(*) FILTER (cell <> '') AS value_count, count(*) FILTER (cell = '') AS null_count
FROM names LEFT JOIN cells USING (drop_id, dataset, column_no)
GROUP BY ALL
"""

QUARANTINE_ON_ERROR = f"""
WITH {_LINES}, judged AS (
    SELECT drop_id,
           NOT list_contains(header, 'barcode') OR count(*) OVER (PARTITION BY drop_id, barcode) > 1 AS rejected
    FROM lines WHERE dataset = 'barcodes' AND is_well_formed
)
SELECT drop_id,
       CASE WHEN NOT list_contains(header, 'barcode') THEN 'error'
            WHEN bool_or(rejected) THEN 'duplicates' ELSE 'valid' END AS verdict,
       count(rejected) AS total_rows, count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected) AS clean_rows
FROM headers LEFT JOIN judged USING (drop_id) WHERE dataset = 'barcodes'
GROUP BY drop_id, header
"""

CROSS_DROP_DUPLICATES = f"""
WITH {_LINES}
SELECT barcode, count(DISTINCT drop_id) AS drop_count, count(*) AS line_count,
       min(drop_id) AS first_drop_id, max(drop_id) AS last_drop_id
FROM lines
WHERE is_well_formed AND barcode IS NOT NULL
  AND drop_id IN (SELECT min(drop_id) FROM csv_drops GROUP BY barcodes_csv)
GROUP BY barcode HAVING drop_count > 1
"""

RECONCILE_CSV_DROPS = rf"""
WITH {_OUTCOMES}
SELECT drop_id, o.customer_id, order_id,
       '[' || string_agg('''' || replace(replace(b.barcode, '\', '\\'), '''', '\''') || '''', ', '
                         ORDER BY b.line_no) || ']' AS barcodes
FROM typed o JOIN typed b USING (drop_id, order_id) JOIN outcomes USING (drop_id)
WHERE outcome = 'ok' AND o.dataset = 'orders' AND b.barcode IS NOT NULL
GROUP BY ALL
"""

REJECT_SOURCE_TRACE = f"""
WITH {_OUTCOMES}, traced AS (
    SELECT drop_id, dataset, line_no, barcode, try_cast(order_text AS BIGINT) AS order_id,
           array_to_string(list_transform(
               list_zip(header, fields), lambda pair: '"' || pair[1] || '": ' || if(pair[2] = '', 'None', pair[2])
           ), ', ') AS record
    FROM lines WHERE drop_id IN (SELECT drop_id FROM outcomes WHERE outcome = 'ok')
), b AS (FROM traced WHERE dataset = 'barcodes'), o AS (FROM traced WHERE dataset = 'orders')
SELECT drop_id, 'Orders without barcodes found' AS rule, o.line_no AS order_line_no, b.line_no AS barcode_line_no,
       o.record AS order_record, b.record AS barcode_record
FROM o LEFT JOIN b USING (drop_id, order_id) WHERE b.barcode IS NULL
UNION ALL
SELECT drop_id, 'Duplicate barcodes found', NULL, line_no, NULL, record
FROM b QUALIFY count(*) OVER (PARTITION BY drop_id, barcode) > 1
"""
