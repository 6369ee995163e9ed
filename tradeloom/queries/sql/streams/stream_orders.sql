-- uses: import_orders
SELECT partner_id, client_order_ref, message_id, line_count, promised_at FROM import_orders WHERE status = 'accepted'
