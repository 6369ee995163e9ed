-- uses: response_documents
WITH judged AS (
    SELECT *, json_extract(document, '$.data.companies.edges[0].node') AS hit,
           CASE WHEN http_error THEN 'http_error' WHEN (hit ->> '$.id') IS NULL THEN 'not_found'
                ELSE 'success' END AS outcome,
           CASE WHEN outcome = 'success' THEN hit END AS node
    FROM response_documents
    WHERE kind = 'company_lookup'
)
SELECT response_id, request_key AS customer_ref, outcome, node ->> '$.id' AS company_gid,
       node ->> '$.externalId' AS remote_ref, node ->> '$.name' AS company_name
FROM judged
