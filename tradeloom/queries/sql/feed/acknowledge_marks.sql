-- uses: publish_stock_feed
SELECT s.store, m.product_id, m.warehouse_id, m.date_added
FROM regional_marks m JOIN storefronts s ON list_contains(s.regions, m.region)
WHERE NOT EXISTS (
    SELECT 1 FROM publish_stock_feed f WHERE f.store = s.store AND f.product_id = m.product_id AND f.region = m.region
)
