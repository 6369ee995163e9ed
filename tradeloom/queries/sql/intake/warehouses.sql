-- The warehouses among the master records.
SELECT record_id AS warehouse_id, region, for_orders FROM master_records WHERE kind = 'warehouse'
