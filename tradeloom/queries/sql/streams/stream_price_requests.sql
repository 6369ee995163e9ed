-- uses: publish_price_books
SELECT customer_ref, doc_key, owner_gid, send_order, message_id, requested_at, value
FROM publish_price_books JOIN served_requests USING (customer_ref)
