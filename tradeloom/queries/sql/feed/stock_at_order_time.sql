-- uses: read_order_messages, stock_level_history
SELECT message_id, row_idx, m.store, r.sku, r.quantity, h.quantity AS published_stock, h.valid_from AS published_since,
       r.quantity > h.quantity AS exceeds_stock
FROM read_order_messages r
JOIN inbox_messages m USING (message_id)
LEFT JOIN stock_level_history h ON h.store = m.store AND h.sku = r.sku
    AND h.valid_from <= m.received_at AND m.received_at < coalesce(h.valid_to, 'infinity')
WHERE NOT malformed
