-- uses: accepted_orders
-- The rows of the accepted orders.
SELECT r.*, o.partner_id, o.received_at FROM order_rows r JOIN accepted_orders o USING (message_id, client_order_ref)
