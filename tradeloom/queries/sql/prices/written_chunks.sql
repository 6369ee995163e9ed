-- uses: classify_write_results, price_manifests
-- The accepted chunk writes of the customers who are served today.
SELECT m.customer_ref, m.pricelist_id, m.chunk_count, w.response_id, w.request_key AS doc_key,
       try_cast(w.request_key[9:] AS INT) AS chunk_no, d.called_at, d.document
FROM classify_write_results w
JOIN response_documents d USING (response_id)
JOIN price_request_outcomes o ON o.message_id = w.message_id
JOIN price_manifests m ON m.customer_ref = o.customer_ref
WHERE w.kind = 'price_write' AND w.outcome = 'ok' AND regexp_full_match(w.request_key, 'pricing_[0-9]{1,9}')
