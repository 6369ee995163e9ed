-- uses: read_stock_feed, store_lists, eligible_skus, matched_variants
-- Every feed row that a sync takes, judged against the snapshot.
SELECT f.message_id, f.row_idx, f.store, f.sku, f.colour, s.sync_mode, s.location_ref,
       v.variant_gid, v.item_gid, v.title, v.current_stock,
       if(sync_mode = 'changed' AND quantity_state = 'blank', 0, quantity) AS wanted,
       CASE WHEN wanted IS NULL THEN 'bad_quantity' WHEN v.variant_gid IS NULL THEN 'no_variant'
            WHEN v.current_stock IS NULL THEN 'no_stock_level' END AS reason,
       CASE WHEN reason IS NOT NULL THEN 'FAILED'
            WHEN sync_mode = 'changed' AND wanted = v.current_stock THEN 'No Change'
            ELSE 'Pending Update' END AS status,
       if(status = 'Pending Update' AND sync_mode = 'changed' AND colour = 'Unlimited', 0, wanted) AS target_stock,
       CASE WHEN status = 'Pending Update' THEN target_stock - v.current_stock END AS delta
FROM read_stock_feed f
JOIN store_lists s ON s.store = f.store
LEFT JOIN eligible_skus e ON e.pricelist_id = s.pricelist_id AND e.sku = f.sku
LEFT JOIN matched_variants v ON v.store = f.store AND v.sku = f.sku
WHERE sync_mode = 'full' OR (sync_mode = 'changed' AND e.sku IS NOT NULL)
