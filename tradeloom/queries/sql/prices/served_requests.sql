-- uses: price_request_outcomes
-- Each served customer's newest request.
SELECT o.*, received_at AS requested_at
FROM price_request_outcomes o JOIN inbox_messages USING (message_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY received_at DESC, message_id DESC) = 1
