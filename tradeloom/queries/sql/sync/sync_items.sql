-- uses: judged_feed_rows
-- The last judged row of each store and SKU.
SELECT * FROM judged_feed_rows
QUALIFY row_number() OVER (PARTITION BY store, sku ORDER BY message_id DESC, row_idx DESC) = 1
