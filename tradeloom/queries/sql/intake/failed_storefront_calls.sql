-- uses: flatten_variant_responses, flatten_company_responses, classify_write_results
WITH outcomes AS (
    SELECT response_id, outcome FROM flatten_variant_responses
    UNION ALL SELECT response_id, outcome FROM flatten_company_responses
    UNION ALL SELECT response_id, outcome FROM classify_write_results
), answers AS (
    SELECT *, CASE
        WHEN outcome = 'errors' AND json_type(document, '$.errors') = 'VARCHAR' THEN [document ->> '$.errors']
        WHEN outcome = 'errors' THEN document ->> '$.errors[*].message'
        WHEN outcome = 'user_errors' AND kind = 'price_write'
            THEN document ->> '$.data.metafieldsSet.userErrors[*].message'
        WHEN outcome = 'user_errors'
            THEN document ->> '$.data.inventoryBulkAdjustQuantityAtLocation.userErrors[*].message' END AS messages
    FROM response_documents JOIN outcomes USING (response_id)
)
SELECT kind, store, message_id, request_key, count(*) OVER one_call AS attempts, response_id, called_at, status_code,
       outcome, coalesce(list_aggregate(messages, 'string_agg', '; '), body) AS error_text
FROM answers
WINDOW one_call AS (PARTITION BY kind, store, message_id, request_key)
QUALIFY response_id = max(response_id) OVER one_call AND NOT bool_or(outcome IN ('success', 'ok')) OVER one_call
