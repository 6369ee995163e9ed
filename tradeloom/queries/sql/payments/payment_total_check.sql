-- uses: read_payment_messages
WITH totals AS (
    SELECT message_id, order_number, min(row_idx) AS row_idx,
           CASE WHEN count(quantity) = count(*) AND count(price) = count(*)
                THEN sum(quantity::DECIMAL(19,3) * price) END AS goods
    FROM read_payment_messages
    GROUP BY message_id, order_number
    HAVING NOT bool_or(malformed)
)
SELECT message_id, order_number, total_price, round(goods + shipping_price, 2)::DECIMAL(28,2) AS expected_total,
       CASE WHEN abs(total_price - expected_total) <= 0.01 THEN 'consistent'
            WHEN abs(total_price - expected_total) > 0.01 THEN 'mismatch' ELSE 'unreadable' END AS verdict,
       lower(confirmed) = 'true' AND lower(payment_status) = 'paid' AS captured
FROM totals JOIN read_payment_messages USING (message_id, order_number, row_idx)
