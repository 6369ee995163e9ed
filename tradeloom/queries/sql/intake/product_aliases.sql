-- One row per entry of a product's alias list.
SELECT product_id, entry.partner_ref, entry.name FROM (SELECT product_id, unnest(aliases) AS entry FROM products)
