-- uses: read_order_messages, read_payment_messages
WITH o AS (
    SELECT * FROM read_order_messages JOIN inbox_messages USING (message_id)
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY message_id, client_order_ref)
), p AS (
    SELECT * FROM read_payment_messages JOIN inbox_messages USING (message_id)
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY message_id, order_number)
)
SELECT o.message_id AS order_message_id, p.message_id AS payment_message_id, o.client_order_ref, o.account,
       o.received_at AS ordered_at, p.received_at AS paid_at, p.total_price AS amount
FROM o JOIN p ON p.account = o.account AND p.order_number = o.client_order_ref
WHERE NOT o.malformed AND NOT p.malformed AND o.account <> '' AND o.client_order_ref <> ''
  AND p.received_at BETWEEN o.received_at - INTERVAL 1 DAY AND o.received_at + INTERVAL 7 DAY
