-- uses: audit_lines
WITH lines AS (
    SELECT *, coalesce(filler, CASE WHEN status = 'FAILED' THEN '#N/A' END) AS mask
    FROM audit_lines
    WHERE sync_mode = 'full'
)
SELECT message_id, line_no, logged_at, coalesce(mask, variant_ref) AS variant_ref, coalesce(mask, item_ref) AS item_ref,
       coalesce(mask, current_stock::VARCHAR) AS current_stock,
       coalesce(filler, target_stock::VARCHAR, '') AS target_stock,
       coalesce(mask, delta::VARCHAR) AS delta, coalesce(filler, sku) AS sku, status, message
FROM lines
