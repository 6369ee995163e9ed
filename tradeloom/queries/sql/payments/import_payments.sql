-- uses: read_payment_messages, accounts
WITH headers AS (
    SELECT *, bool_or(malformed) OVER payment AS any_malformed
    FROM read_payment_messages
    WINDOW payment AS (PARTITION BY message_id, order_number)
    QUALIFY row_idx = min(row_idx) OVER payment
)
SELECT message_id, order_number,
       CASE WHEN any_malformed OR total_price IS NULL THEN 'malformed' WHEN partner_id IS NULL THEN 'unknown_customer'
            ELSE 'created' END AS status,
       partner_id, (SELECT min(record_id) FROM master_records WHERE kind = 'currency' AND name = currency)
           AS currency_id,
       total_price AS amount, CASE status WHEN 'created' THEN 'inbound' END AS payment_type,
       CASE status WHEN 'created' THEN false END AS is_internal_transfer,
       CASE status WHEN 'created' THEN 91::BIGINT END AS destination_account,
       CASE status WHEN 'created' THEN 'allocated' END AS allocation_state
FROM headers LEFT JOIN accounts ON ref = account
