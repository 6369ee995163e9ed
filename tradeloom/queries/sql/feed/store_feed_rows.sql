-- uses: regional_stock
-- Every feed row that each store is waiting for, in feed order.
SELECT store,
       row_number() OVER (
           PARTITION BY store ORDER BY date_added NULLS LAST, product_id, region, default_code NULLS LAST
       )::INT AS position,
       product_id, potential_qty, default_code, region, date_added, colour
FROM regional_stock JOIN storefronts ON list_contains(regions, region)
