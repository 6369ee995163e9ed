SELECT 'unusable_sku' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (coalesce(sku, '') IN ('', 'NULL')) AS violations
FROM products
UNION ALL
SELECT 'shadowed_sku', count(*),
       count(sku) FILTER (sku NOT IN ('', 'NULL')) - count(DISTINCT sku) FILTER (sku NOT IN ('', 'NULL'))
FROM products
UNION ALL
SELECT 'shadowed_ref', count(*), count(ref) - count(DISTINCT ref) FROM partners
UNION ALL
SELECT 'unknown_pricelist', count(*), count(t.pricelist_id) - count(l.pricelist_id)
FROM partners t LEFT JOIN pricelists l ON l.pricelist_id = t.pricelist_id
UNION ALL
SELECT 'orphan_price', count(*), count(*) - count(p.product_id)
FROM price_cache t LEFT JOIN products p ON p.product_id = t.product_id
UNION ALL
SELECT 'orphan_stock', count(*), count(*) - count(p.product_id)
FROM warehouse_stock t LEFT JOIN products p ON p.product_id = t.product_id
UNION ALL
SELECT 'orphan_mark', count(*), count(*) - count(p.product_id)
FROM stock_marks t LEFT JOIN products p ON p.product_id = t.product_id
