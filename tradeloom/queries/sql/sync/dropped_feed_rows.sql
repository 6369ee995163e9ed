-- uses: read_stock_feed, store_lists, eligible_skus, product_aliases
WITH dropped AS (
    SELECT store, sku, pricelist_id, count(*) AS feed_rows, max(message_id) AS last_message_id
    FROM read_stock_feed JOIN store_lists USING (store) ANTI JOIN eligible_skus USING (pricelist_id, sku)
    WHERE sync_mode = 'changed'
    GROUP BY ALL
)
SELECT store, sku,
       CASE WHEN pricelist_id IS NULL THEN 'no_pricelist'
            WHEN sku IN (SELECT sku FROM products) THEN 'not_eligible'
            WHEN sku IN (SELECT name FROM product_aliases WHERE partner_ref = 'CHANNEL') THEN 'alias'
            ELSE 'unknown_sku' END AS reason,
       feed_rows, last_message_id
FROM dropped
