-- uses: store_feed_rows, store_lists, eligible_skus, matched_variants
WITH last_rows AS (
    SELECT store, default_code AS sku, product_id, region, colour, trunc(potential_qty)::BIGINT AS quantity
    FROM store_feed_rows
    WHERE default_code <> ''
    QUALIFY position = max(position) OVER (PARTITION BY store, default_code)
), judged AS (
    SELECT r.*, s.sync_mode, v.current_stock,
           CASE WHEN v.variant_gid IS NULL THEN 'no_variant'
                WHEN v.current_stock IS NULL THEN 'no_stock_level' END AS reason,
           CASE WHEN reason IS NOT NULL THEN 'FAILED'
                WHEN sync_mode = 'changed' AND quantity = v.current_stock THEN 'No Change'
                ELSE 'Pending Update' END AS status
    FROM last_rows r
    JOIN store_lists s ON s.store = r.store
    LEFT JOIN eligible_skus e ON e.pricelist_id = s.pricelist_id AND e.sku = r.sku
    LEFT JOIN matched_variants v ON v.store = r.store AND v.sku = r.sku
    WHERE sync_mode = 'full' OR (sync_mode = 'changed' AND e.sku IS NOT NULL)
)
SELECT store, sku, product_id, region, current_stock,
       if(status = 'Pending Update' AND sync_mode = 'changed' AND colour = 'Unlimited', 0, quantity) AS target_stock,
       CASE WHEN status = 'Pending Update' THEN target_stock - current_stock END AS delta, status, reason
FROM judged
