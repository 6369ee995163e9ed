-- uses: read_stock_feed, regional_marks, product_aliases
WITH sent AS (
    SELECT f.store, p.product_id, f.region, f.sku, f.message_id, f.quantity AS sent_stock
    FROM read_stock_feed f
    JOIN storefronts s ON s.store = f.store AND list_contains(s.regions, f.region)
    JOIN products p ON p.product_id::VARCHAR = f.product_ref
    WHERE quantity_state = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY f.store, p.product_id, f.region, f.sku ORDER BY message_id DESC, row_idx DESC) = 1
), totals AS (
    SELECT product_id, region, sum(potential_qty) AS total
    FROM warehouse_stock JOIN warehouses USING (warehouse_id)
    GROUP BY ALL
), codes AS (
    SELECT p.product_id, coalesce(a.name, p.sku, '') AS sku, count(*) AS listings
    FROM products p
    LEFT JOIN product_aliases a ON a.product_id = p.product_id AND a.partner_ref = 'CHANNEL' AND a.name IS NOT NULL
    WHERE p.published
    GROUP BY ALL
)
SELECT sent.*, trunc(total * listings)::BIGINT AS erp_stock, coalesce(marks, 0) AS pending_marks, marks IS NULL AS lost
FROM sent
JOIN totals USING (product_id, region)
JOIN codes USING (product_id, sku)
LEFT JOIN (SELECT product_id, region, count(*) AS marks FROM regional_marks GROUP BY ALL) USING (product_id, region)
WHERE erp_stock <> sent_stock
