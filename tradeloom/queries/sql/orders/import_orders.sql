-- uses: order_promised_dates
SELECT message_id, client_order_ref, partner_id, status,
       CASE status WHEN 'malformed' THEN malformed_row WHEN 'unknown_product' THEN unknown_row END AS bad_row,
       line_count, promised_at
FROM order_verdicts LEFT JOIN order_promised_dates USING (message_id, client_order_ref)
