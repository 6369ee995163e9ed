-- uses: stream_payments
WITH booked AS (
    SELECT *, min(message_id) OVER (PARTITION BY partner_id, order_number, currency_id, amount) AS original_message_id
    FROM stream_payments
)
SELECT b.message_id, order_number, partner_id, amount, original_message_id,
       if(own.body = original.body, 'redelivered', 'repeated') AS cause
FROM booked b
JOIN inbox_messages own ON own.message_id = b.message_id
JOIN inbox_messages original ON original.message_id = b.original_message_id
WHERE b.message_id <> original_message_id
