-- uses: batched_items
-- The payloads of both sync modes.
SELECT sync_mode, message_id, batch_no, store, count(*)::INT AS item_count, sum(delta)::BIGINT AS net_delta,
       min(row_idx) AS first_row, max(row_idx) AS last_row,
       CASE sync_mode
           WHEN 'changed' THEN to_json({
               locationId: min(location_token),
               inventoryItemAdjustments: list({inventoryItemId: item_token, availableDelta: delta} ORDER BY row_idx)})
           ELSE to_json(list({inventoryItemId: item_ref, delta: delta, locationId: location_gid} ORDER BY row_idx))
       END::VARCHAR AS payload,
       'stock/' || message_id || '/' || batch_no AS payload_id
FROM batched_items
GROUP BY sync_mode, message_id, batch_no, store
