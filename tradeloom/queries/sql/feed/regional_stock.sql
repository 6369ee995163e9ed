-- uses: regional_marks, product_aliases
WITH totals AS (
    SELECT product_id, region, sum(potential_qty) AS total
    FROM warehouse_stock JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
    HAVING total IS NOT NULL
), codes AS (
    SELECT p.product_id, coalesce(a.name, p.sku) AS default_code, p.colour, count(*) AS listings
    FROM products p
    LEFT JOIN product_aliases a ON a.product_id = p.product_id AND a.partner_ref = 'CHANNEL' AND a.name IS NOT NULL
    WHERE p.published
    GROUP BY ALL
)
SELECT DISTINCT product_id, region, date_added, default_code, (total * listings)::DECIMAL(28,3) AS potential_qty, colour
FROM regional_marks JOIN totals USING (product_id, region) JOIN codes USING (product_id)
