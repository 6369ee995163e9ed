-- uses: response_documents
WITH judged AS (
    SELECT *, CASE WHEN http_error THEN 'http_error'
                   WHEN json_type(document, '$.data.productVariants') IS DISTINCT FROM 'OBJECT' THEN 'invalid'
                   WHEN json_array_length(document, '$.data.productVariants.edges') > 0 THEN 'success'
                   ELSE 'not_found' END AS outcome,
           CASE WHEN outcome = 'success' THEN json_extract(document, '$.data.productVariants.edges[0].node') END AS node
    FROM response_documents
    WHERE kind = 'variant_lookup'
)
SELECT response_id, store, request_key, called_at, outcome, node ->> '$.id' AS variant_gid,
       node ->> '$.sku' AS remote_sku, node ->> '$.inventoryItem.id' AS item_gid,
       node ->> '$.product.id' AS product_gid, node ->> '$.product.title' AS title,
       (node ->> '$.inventoryItem.inventoryLevel.available')::BIGINT AS current_stock
FROM judged
