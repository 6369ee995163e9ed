-- uses: price_manifests
SELECT customer_ref, 'pricing_' || chunk_no AS doc_key, company_gid AS owner_gid, 'custom' AS namespace,
       'json' AS value_type, chunk_no AS send_order, first_sku, last_sku, sku_count::BIGINT AS sku_count,
       prices AS value
FROM served_requests JOIN price_chunks USING (pricelist_id)
UNION ALL
SELECT customer_ref, 'pricing_master', company_gid, 'custom', 'json', chunk_count, min(first_sku), max(last_sku),
       sum(sku_count)::BIGINT, manifest
FROM served_requests JOIN price_manifests USING (customer_ref, pricelist_id) JOIN price_chunks USING (pricelist_id)
GROUP BY ALL
