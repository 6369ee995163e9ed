-- uses: read_order_messages
WITH placed AS (
    SELECT * REPLACE (shipping_price::VARCHAR AS shipping_price),
           row_idx = min(row_idx) OVER (PARTITION BY message_id, client_order_ref) AS is_header
    FROM read_order_messages
), cells AS (
    SELECT message_id, client_order_ref, row_idx, is_header, field, cell
    FROM placed UNPIVOT (cell FOR field IN (
        account, contact, company, street, street2, city, state, postcode, country, phone, mobile, email,
        commitment_date, shipping_title, shipping_price
    ))
)
SELECT message_id, client_order_ref, field, h.cell AS header_value, count(*) AS conflicting_rows,
       min(r.row_idx) AS first_row, arg_min(r.cell, r.row_idx) AS first_value
FROM cells h JOIN cells r USING (message_id, client_order_ref, field)
WHERE h.is_header AND r.cell <> h.cell
GROUP BY ALL
