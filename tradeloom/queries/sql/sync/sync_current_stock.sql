-- uses: batched_items, classify_write_results, stream_variant_snapshot
WITH confirmed AS (
    SELECT b.variant_gid, b.delta, min(r.called_at) AS accepted_at
    FROM batched_items b
    JOIN classify_write_results w ON w.message_id = b.message_id AND w.request_key = b.batch_no::VARCHAR
    JOIN api_responses r USING (response_id)
    WHERE w.kind = 'stock_write' AND w.outcome = 'ok'
    GROUP BY ALL
), variants AS (
    SELECT variant_gid, store, sku,
           CASE WHEN current_stock IS NOT NULL AND NOT (change = 'updated' AND seen_at > accepted_at) THEN delta END
               AS carried_delta,
           current_stock + coalesce(carried_delta, 0) AS stock
    FROM stream_variant_snapshot LEFT JOIN confirmed USING (variant_gid)
    WHERE sku <> ''
    QUALIFY row_number() OVER (PARTITION BY store, sku ORDER BY variant_gid) = 1
), judged AS (
    SELECT *, CASE WHEN wanted IS NULL THEN 'bad_quantity' WHEN variant_gid IS NULL THEN 'no_variant'
                   WHEN stock IS NULL THEN 'no_stock_level' END AS reason,
           CASE WHEN reason IS NOT NULL THEN 'FAILED' WHEN sync_mode = 'changed' AND wanted = stock THEN 'No Change'
                ELSE 'Pending Update' END AS status,
           if(status = 'Pending Update' AND sync_mode = 'changed' AND colour = 'Unlimited', 0, wanted) AS target_stock
    FROM (SELECT store, sku, message_id, row_idx, sync_mode, colour, wanted FROM sync_items)
    LEFT JOIN variants USING (store, sku)
)
SELECT store, sku, message_id, row_idx, variant_gid, carried_delta, stock AS current_stock, target_stock,
       CASE WHEN status = 'Pending Update' THEN target_stock - stock END AS delta, status, reason
FROM judged
