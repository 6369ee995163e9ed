-- uses: match_or_create_addresses
SELECT message_id, client_order_ref, address_key, contact AS name, company, street, street2, city, state,
       postcode AS zip, country, phone, mobile, email, 'delivery' AS type, true AS is_direct, true AS is_customer,
       false AS is_supplier
FROM match_or_create_addresses JOIN accepted_orders USING (message_id, client_order_ref)
WHERE creates_address
