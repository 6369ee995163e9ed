-- uses: order_promised_dates, price_book_lines
SELECT r.message_id, r.row_idx, r.sku, r.price AS charged_price, b.price AS book_price,
       CASE WHEN v.status IS DISTINCT FROM 'ok' THEN 'no_book' WHEN b.price IS NULL THEN 'not_listed'
            WHEN r.price = b.price THEN 'equal'
            WHEN r.price < b.price THEN 'undercharged' ELSE 'overcharged' END AS verdict,
       ((r.price - b.price)::DECIMAL(19,4) * r.quantity)::DECIMAL(38,7) AS difference
FROM accepted_rows r
JOIN order_promised_dates d USING (message_id, client_order_ref)
JOIN partners p USING (partner_id)
LEFT JOIN validate_price_cache v ON v.pricelist_id = p.pricelist_id
LEFT JOIN price_book_lines b ON b.pricelist_id = p.pricelist_id AND b.sku = r.sku AND b.carrier_ref = d.carrier_ref
