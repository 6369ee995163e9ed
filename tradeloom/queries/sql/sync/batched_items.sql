-- uses: sync_items, normalize_remote_ids
-- The pending items with their batch and storefront ids.
SELECT *, ((row_number() OVER (PARTITION BY message_id ORDER BY row_idx) - 1) // 100)::INT AS batch_no
FROM sync_items JOIN normalize_remote_ids USING (variant_gid)
WHERE status = 'Pending Update'
