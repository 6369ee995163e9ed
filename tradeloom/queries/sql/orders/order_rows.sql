-- uses: read_order_messages
-- The order rows with the product that their SKU stands for.
SELECT r.*, (SELECT min(product_id) FROM products p WHERE p.sku = r.sku) AS product_id FROM read_order_messages r
