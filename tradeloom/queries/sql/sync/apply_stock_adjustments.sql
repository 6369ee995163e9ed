-- uses: batch_outcomes
WITH confirmed AS (
    SELECT variant_gid, delta
    FROM batched_items JOIN batch_outcomes o USING (message_id, batch_no)
    WHERE o.status = 'Success'
)
SELECT DISTINCT variant_gid, store, sku, current_stock AS stock_before, delta AS applied_delta,
       current_stock + coalesce(delta, 0) AS stock_after
FROM store_variants LEFT JOIN confirmed USING (variant_gid)
