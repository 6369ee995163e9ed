-- uses: warehouses, product_aliases, matched_variants
WITH codes AS (
    SELECT coalesce(a.name, p.sku) AS code, min(p.product_id) AS product_id
    FROM products p
    LEFT JOIN product_aliases a ON a.product_id = p.product_id AND a.partner_ref = 'CHANNEL' AND a.name IS NOT NULL
    WHERE p.published AND code <> ''
    GROUP BY ALL
), ours AS (
    SELECT s.store, c.code AS sku, c.product_id,
           (SELECT trunc(coalesce(sum(potential_qty), 0))::BIGINT
            FROM warehouse_stock k JOIN warehouses w USING (warehouse_id)
            WHERE k.product_id = c.product_id AND list_contains(s.regions, w.region)) AS erp_stock
    FROM storefronts s, codes c
), theirs AS (
    SELECT * FROM matched_variants SEMI JOIN storefronts USING (store)
)
SELECT store, sku, product_id, erp_stock, current_stock AS store_stock,
       CASE WHEN variant_gid IS NULL THEN 'not_listed' WHEN product_id IS NULL THEN 'not_published'
            WHEN current_stock IS NULL THEN 'no_stock_level' WHEN current_stock = erp_stock THEN 'in_step'
            WHEN current_stock > erp_stock THEN 'too_high' ELSE 'too_low' END AS status
FROM ours FULL JOIN theirs USING (store, sku)
