-- uses: csv_records
-- Order and payment records: c holds the cells if there are as many as there should be, n those that are numbers.
SELECT message_id, type, record_no AS row_idx, cells,
       CASE WHEN len(cells) = CASE type WHEN 'ORDER' THEN 24 ELSE 21 END THEN cells END AS c,
       list_transform(c, lambda cell: CASE WHEN regexp_full_match(cell, '-?[0-9]{1,9}(\.[0-9]+)?') THEN cell END) AS n
FROM csv_records
WHERE type <> 'STOCK'
