-- uses: csv_records
WITH cells AS (
    SELECT r.message_id, r.record_no - 1 AS row_idx, r.store, unnest(h.cells) AS name, unnest(r.cells) AS cell,
           generate_subscripts(h.cells, 1) AS place
    FROM csv_records r JOIN csv_records h ON h.message_id = r.message_id AND h.record_no = 0
    WHERE r.type = 'STOCK' AND r.record_no > 0
), named AS (
    SELECT message_id, row_idx, store,
           coalesce(arg_max_null(cell, place) FILTER (name = 'product_id'), '') AS product_ref,
           coalesce(arg_max_null(cell, place) FILTER (name = 'default_code'), '') AS sku,
           coalesce(arg_max_null(cell, place) FILTER (name = 'region'), '') AS region,
           coalesce(arg_max_null(cell, place) FILTER (name = 'colour'), '') AS colour,
           coalesce(arg_max_null(cell, place) FILTER (name = 'date_added'), '') AS date_text,
           coalesce(arg_max_null(cell, place) FILTER (name = 'potential_qty'), '') AS quantity_text
    FROM cells
    GROUP BY ALL
)
SELECT * EXCLUDE (date_text, quantity_text),
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(date_text AS TIMESTAMP) END AS date_added,
       CASE WHEN regexp_full_match(quantity_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND abs(try_cast(trim(quantity_text) AS DOUBLE)) < 1e12
            THEN trunc(try_cast(trim(quantity_text) AS DOUBLE))::BIGINT END AS quantity,
       CASE WHEN quantity_text = '' THEN 'blank' WHEN quantity IS NULL THEN 'invalid' ELSE 'ok' END AS quantity_state
FROM named
