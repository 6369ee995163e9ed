-- uses: fixed_layout_records
SELECT message_id, row_idx, c[1] AS id, coalesce(cells[2], '') AS order_number, c[3] AS account,
       c[4] AS customer_email, c[5] AS billing_name, c[6] AS billing_address, c[7] AS billing_city,
       c[8] AS billing_country, c[9] AS billing_zip, c[10] AS line_item_name, c[11] AS sku,
       n[12]::DECIMAL(18,3) AS quantity, n[13]::DECIMAL(18,4) AS price, n[14]::DECIMAL(18,4) AS total_price,
       n[15]::DECIMAL(18,4) AS subtotal_price, n[16]::DECIMAL(18,4) AS shipping_price, n[17]::DECIMAL(18,4) AS tax,
       c[18] AS currency, c[19] AS created_at, c[20] AS confirmed, c[21] AS payment_status, c IS NULL AS malformed
FROM fixed_layout_records
WHERE type = 'PAYMENT'
