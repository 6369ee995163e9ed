-- uses: sync_items
SELECT store, sku, message_id, row_idx, item_gid, current_stock, target_stock, delta, status, reason
FROM sync_items
WHERE sync_mode = 'full'
