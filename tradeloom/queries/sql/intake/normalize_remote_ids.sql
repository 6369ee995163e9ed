SELECT DISTINCT variant_gid, string_split(variant_gid, '/')[-1] AS variant_ref,
       string_split(item_gid, '/')[-1] AS item_ref, string_split(product_gid, '/')[-1] AS product_ref,
       base64(encode('gid://shop/InventoryItem/' || item_ref)) AS item_token,
       'gid://shop/Location/' || location_ref AS location_gid, base64(encode(location_gid)) AS location_token
FROM store_variants LEFT JOIN storefronts USING (store)
