-- uses: judged_feed_rows
SELECT message_id, row_idx, store, sku, status, reason, target_stock, delta,
       CASE WHEN status = 'Pending Update'
            THEN current_stock + sum(delta) OVER (PARTITION BY message_id, sku ORDER BY row_idx) END::BIGINT
                AS stock_after,
       stock_after - target_stock AS overshoot
FROM judged_feed_rows
