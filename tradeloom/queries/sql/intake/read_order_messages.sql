-- uses: fixed_layout_records
SELECT message_id, row_idx, cells[1] AS client_order_ref, c[2] AS account, c[3] AS sku, c[4] AS customer_product_id,
       c[5] AS description, n[6]::DECIMAL(18,3) AS quantity, n[7]::DECIMAL(18,4) AS price, c[8] AS customer_ref,
       c[9] AS contact, c[10] AS company, c[11] AS street, c[12] AS street2, c[13] AS city, c[14] AS state,
       c[15] AS postcode, c[16] AS country, c[17] AS phone, c[18] AS mobile, c[19] AS commitment_date,
       c[20] AS shipping_code, c[21] AS shipping_title, n[22]::DECIMAL(18,4) AS shipping_price, c[23] AS email,
       c[24] AS delivery_instructions, n[6] IS NULL OR n[7] IS NULL OR n[22] IS NULL AS malformed
FROM fixed_layout_records
WHERE type = 'ORDER'
