-- uses: served_requests, price_chunks
WITH books AS (
    SELECT pricelist_id, count(*)::INT AS chunk_count,
           map_from_entries(list((chunk_no, {first: first_sku, last: last_sku}) ORDER BY chunk_no)) AS ranges
    FROM price_chunks
    GROUP BY ALL
)
SELECT customer_ref, r.pricelist_id, strftime(requested_at, '%Y-%m-%d %H:%M') AS published, c.name AS currency_code,
       c.symbol AS currency_symbol, chunk_count,
       to_json({date: published, delivery_methods: coalesce(carrier_refs, []),
                currency: {code: c.name, symbol: c.symbol}, data: ranges})::VARCHAR AS manifest
FROM served_requests r
JOIN books USING (pricelist_id)
JOIN pricelists l USING (pricelist_id)
JOIN partners USING (partner_id)
LEFT JOIN master_records c ON c.kind = 'currency' AND c.record_id = l.currency_id
