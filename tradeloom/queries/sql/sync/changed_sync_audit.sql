-- uses: audit_lines
WITH lookups AS (
    SELECT message_id, request_key AS sku, request, body
    FROM api_responses
    WHERE kind = 'variant_lookup'
    QUALIFY row_number() OVER (PARTITION BY message_id, request_key ORDER BY response_id DESC) = 1
), lines AS (
    SELECT *, coalesce(filler, CASE WHEN status = 'FAILED' THEN '' END) AS mask
    FROM audit_lines LEFT JOIN lookups USING (message_id, sku)
    WHERE sync_mode = 'changed'
)
SELECT message_id, line_no, logged_at, coalesce(mask, title, '') AS title, coalesce(mask, product_ref) AS product_ref,
       coalesce(mask, variant_ref) AS variant_ref, coalesce(mask, item_ref) AS item_ref,
       coalesce(mask, current_stock::VARCHAR) AS current_stock, coalesce(mask, sku) AS remote_sku,
       coalesce(filler, sku) AS sku, coalesce(filler, target_stock::VARCHAR, '') AS target_stock, status, message,
       coalesce(filler, request, '') AS request, coalesce(filler, body, '') AS response,
       coalesce(filler, '') AS inventory_request, coalesce(filler, '') AS inventory_response
FROM lines
