-- uses: flatten_variant_responses
WITH newest AS (
    SELECT variant_gid, store, remote_sku AS sku, item_gid, product_gid, title, current_stock, called_at AS seen_at
    FROM flatten_variant_responses
    WHERE outcome = 'success' AND variant_gid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY variant_gid ORDER BY called_at DESC, response_id DESC) = 1
), snapshot AS (
    SELECT DISTINCT * FROM store_variants
), changes AS (
    SELECT n.*, if(s.variant_gid IS NULL, 'inserted', 'updated') AS change
    FROM newest n LEFT JOIN snapshot s ON s.variant_gid = n.variant_gid
    WHERE s.variant_gid IS NULL OR n.seen_at > s.seen_at
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM snapshot ANTI JOIN changes USING (variant_gid)
