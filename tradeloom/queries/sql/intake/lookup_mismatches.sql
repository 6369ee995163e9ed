-- uses: flatten_variant_responses, flatten_company_responses
SELECT 'variant_lookup' AS kind, request_key, remote_sku AS found_key, variant_gid AS found_gid, count(*) AS lookups,
       max(response_id) AS last_response_id
FROM flatten_variant_responses
WHERE outcome = 'success' AND remote_sku IS DISTINCT FROM request_key
GROUP BY ALL
UNION ALL
SELECT 'company_lookup', customer_ref, remote_ref, company_gid, count(*), max(response_id)
FROM flatten_company_responses
WHERE outcome = 'success' AND remote_ref IS DISTINCT FROM customer_ref
GROUP BY ALL
