-- uses: accepted_orders
SELECT r.message_id, r.client_order_ref, r.status AS reason, min(a.message_id) AS recovered_message_id,
       arg_min(a.received_at::DATE - r.received_at::DATE, a.message_id)::INT AS days_to_recover
FROM order_verdicts r
LEFT JOIN accepted_orders a ON a.client_order_ref = r.client_order_ref AND a.client_order_ref <> ''
    AND a.message_id > r.message_id AND a.partner_id = coalesce(r.partner_id, a.partner_id)
WHERE r.status NOT IN ('accepted', 'duplicate')
GROUP BY ALL
