-- uses: order_rows, accounts
-- Each order's header row with its totals and status.
WITH totals AS (
    SELECT message_id, client_order_ref, min(row_idx) AS row_idx, count(*) AS line_count,
           sum(quantity::DECIMAL(19,3) * price) AS goods_total, min(row_idx) FILTER (malformed) AS malformed_row,
           min(row_idx) FILTER (product_id IS NULL) AS unknown_row
    FROM order_rows
    GROUP BY message_id, client_order_ref
), headers AS (
    SELECT h.*, t.* EXCLUDE (message_id, client_order_ref, row_idx), a.partner_id, m.received_at, m.store, m.backend_id,
           CASE WHEN shipping_title LIKE '%Next %' THEN 'NEXT'
                WHEN shipping_title LIKE '%Delivery & Installation%' THEN 'INST'
                WHEN regexp_matches(shipping_title, 'Economy|Highlands and Islands') THEN 'ECON' END AS carrier_ref,
           CASE WHEN regexp_full_match(commitment_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00:00')
                THEN try_cast(commitment_date[:19] AS TIMESTAMP) END AS requested_at,
           CASE WHEN malformed_row IS NOT NULL THEN 'malformed' WHEN a.partner_id IS NULL THEN 'unknown_customer'
                WHEN unknown_row IS NOT NULL THEN 'unknown_product' WHEN carrier_ref IS NULL THEN 'unknown_shipping'
                WHEN commitment_date <> '' AND requested_at IS NULL THEN 'bad_date'
                WHEN goods_total = 0 THEN 'zero_value' END AS fault
    FROM totals t
    JOIN order_rows h ON h.message_id = t.message_id AND h.row_idx = t.row_idx
    JOIN inbox_messages m ON m.message_id = t.message_id
    LEFT JOIN accounts a ON a.ref = h.account
)
SELECT h.*,
       CASE WHEN fault IN ('malformed', 'unknown_customer') THEN fault
            WHEN EXISTS (SELECT 1 FROM existing_orders e
                         WHERE e.partner_id = h.partner_id AND e.client_order_ref = h.client_order_ref)
              OR EXISTS (SELECT 1 FROM headers e
                         WHERE e.partner_id = h.partner_id AND e.client_order_ref = h.client_order_ref
                           AND e.fault IS NULL AND e.message_id < h.message_id) THEN 'duplicate'
            ELSE coalesce(fault, 'accepted') END AS status
FROM headers h
