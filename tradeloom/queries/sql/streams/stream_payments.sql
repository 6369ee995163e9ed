-- uses: import_payments
SELECT message_id, order_number, partner_id, currency_id, amount, received_at AS booked_at
FROM import_payments JOIN inbox_messages USING (message_id)
WHERE status = 'created'
