-- uses: read_stock_feed
WITH counted AS (
    SELECT f.store, sku, received_at, quantity
    FROM read_stock_feed f JOIN inbox_messages USING (message_id)
    WHERE f.store IS NOT NULL AND sku <> '' AND quantity_state = 'ok'
    QUALIFY row_number() OVER (PARTITION BY f.store, sku, received_at ORDER BY message_id DESC, row_idx DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY store, sku ORDER BY received_at)
              - row_number() OVER (PARTITION BY store, sku, quantity ORDER BY received_at) AS island
    FROM counted
), periods AS (
    SELECT store, sku, quantity, min(received_at) AS valid_from, count(*) AS reports
    FROM islands
    GROUP BY store, sku, quantity, island
)
SELECT store, sku, valid_from, lead(valid_from) OVER (PARTITION BY store, sku ORDER BY valid_from) AS valid_to,
       quantity, reports, quantity <= 0 AS out_of_stock
FROM periods
