-- uses: store_feed_rows
SELECT DISTINCT store, product_id, region, default_code, potential_qty, colour FROM store_feed_rows
