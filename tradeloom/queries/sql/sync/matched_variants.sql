-- The variant that each store's SKU stands for.
SELECT *
FROM store_variants
WHERE sku <> ''
QUALIFY row_number() OVER (PARTITION BY store, sku ORDER BY variant_gid) = 1
