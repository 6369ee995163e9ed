-- uses: matched_variants
SELECT DISTINCT v.variant_gid, store, sku, v.current_stock, m.variant_gid AS matched_gid,
       if(sku <> '', 'shadowed', 'no_sku') AS reason
FROM store_variants v LEFT JOIN matched_variants m USING (store, sku)
WHERE v.variant_gid NOT IN (SELECT variant_gid FROM matched_variants)
