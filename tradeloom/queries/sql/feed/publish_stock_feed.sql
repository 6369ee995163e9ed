-- uses: store_feed_rows
SELECT * FROM store_feed_rows WHERE position <= 1000
