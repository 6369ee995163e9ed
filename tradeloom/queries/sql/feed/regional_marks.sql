-- uses: warehouses
-- The marks whose warehouse has a region.
SELECT product_id, warehouse_id, date_added, region
FROM stock_marks JOIN warehouses USING (warehouse_id)
WHERE region IS NOT NULL
