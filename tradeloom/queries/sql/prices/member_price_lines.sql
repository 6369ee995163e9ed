-- The cache lines whose product belongs to their list.
SELECT c.pricelist_id, c.line_id, c.fixed_price, p.sku, r.ref AS carrier_ref
FROM price_cache c
JOIN pricelists l USING (pricelist_id)
JOIN products p USING (product_id)
LEFT JOIN master_records r ON r.kind = 'carrier' AND r.record_id = c.carrier_id
WHERE list_contains(l.categories, p.category)
