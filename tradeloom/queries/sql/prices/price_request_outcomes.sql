-- uses: accounts, validate_price_cache, flatten_company_responses
WITH companies AS (
    SELECT customer_ref, arg_max(company_gid, response_id) AS company_gid
    FROM flatten_company_responses
    WHERE outcome = 'success'
    GROUP BY ALL
)
SELECT message_id, external_id AS customer_ref, a.partner_id, v.pricelist_id, c.company_gid,
       CASE WHEN a.partner_id IS NULL THEN 'unknown_customer' WHEN v.pricelist_id IS NULL THEN 'no_pricelist'
            WHEN c.company_gid IS NULL THEN 'no_company' ELSE v.status END AS status
FROM inbox_messages m
LEFT JOIN accounts a ON a.ref = m.external_id
LEFT JOIN validate_price_cache v ON v.pricelist_id = a.pricelist_id
LEFT JOIN companies c ON c.customer_ref = m.external_id
WHERE type = 'PRICE'
