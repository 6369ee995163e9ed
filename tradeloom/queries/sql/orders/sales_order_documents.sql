-- uses: order_promised_dates, match_or_create_addresses
WITH nested AS (
    SELECT message_id, client_order_ref,
           list(struct_pack(line_ref, product_id, quantity, price_unit, route_id) ORDER BY line_ref) AS lines
    FROM sales_order_lines
    GROUP BY ALL
)
SELECT message_id, client_order_ref, partner_id, backend_id, client_order_ref AS external_id, 'Web Order' AS origin,
       'confirmed' AS state, address_key, d.carrier_ref, promised_at, delivery_instructions,
       shipping_price AS delivery_charge, goods_total, lines
FROM accepted_orders
JOIN order_promised_dates d USING (message_id, client_order_ref)
JOIN match_or_create_addresses USING (message_id, client_order_ref)
JOIN nested USING (message_id, client_order_ref)
