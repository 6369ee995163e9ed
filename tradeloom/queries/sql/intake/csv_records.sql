-- Every record of every CSV body, with its number in the message and its unquoted cells.
WITH bodies AS (
    SELECT * EXCLUDE (body),
           list_filter(
               regexp_extract_all(body, '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\r\n]*))*'),
               lambda record: record <> ''
           ) AS records
    FROM inbox_messages
    WHERE type IN ('ORDER', 'PAYMENT', 'STOCK')
), records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM bodies
)
SELECT message_id, type, store, record_no::INT AS record_no,
       list_transform(
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       ) AS cells
FROM records
