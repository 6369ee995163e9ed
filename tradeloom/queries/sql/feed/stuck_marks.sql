-- uses: warehouses
WITH judged AS (
    SELECT m.*,
           CASE WHEN w.region IS NULL THEN 'no_region'
                WHEN NOT EXISTS (SELECT 1 FROM storefronts WHERE list_contains(regions, w.region)) THEN 'no_subscriber'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN p.published IS NOT TRUE THEN 'unpublished'
                WHEN NOT EXISTS (
                    SELECT 1 FROM warehouse_stock s JOIN warehouses o USING (warehouse_id)
                    WHERE s.product_id = m.product_id AND o.region = w.region AND s.potential_qty IS NOT NULL
                ) THEN 'no_stock_row' END AS reason
    FROM stock_marks m
    LEFT JOIN warehouses w ON w.warehouse_id = m.warehouse_id
    LEFT JOIN products p ON p.product_id = m.product_id
)
SELECT product_id, warehouse_id, reason, count(*) AS marks, min(date_added) AS oldest_at
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
