-- uses: response_documents
WITH writes AS (
    SELECT *, kind = 'stock_write' AS is_stock,
           json_extract(document, if(is_stock, '$.data.inventoryBulkAdjustQuantityAtLocation', '$.data.metafieldsSet'))
               AS result
    FROM response_documents
    WHERE kind IN ('stock_write', 'price_write')
)
SELECT response_id, kind, message_id, request_key,
       CASE WHEN is_stock AND http_error THEN 'http_error'
            WHEN document IS NULL THEN 'not_json'
            WHEN is_stock AND NOT list_contains(json_keys(document), 'data') THEN 'no_data'
            WHEN list_contains(json_keys(document), 'errors') THEN 'errors'
            WHEN 'NULL' IN (json_type(document, '$.data'), json_type(result)) THEN 'no_result'
            WHEN NOT is_stock AND result IS NULL THEN 'no_result'
            WHEN json_array_length(result, '$.userErrors') > 0 THEN 'user_errors'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'user_errors' THEN result ->> '$.userErrors[0].message' END AS user_error
FROM writes
