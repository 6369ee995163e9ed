SELECT DISTINCT pricelist_id, sku
FROM price_cache JOIN products p USING (product_id)
WHERE p.active AND p.template.active AND p.template.type = 'product' AND sku NOT IN ('', 'NULL')
