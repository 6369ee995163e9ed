-- uses: price_book_lines
SELECT currency_id, sku, carrier_ref, count(*) AS list_count, min(price) AS min_price,
       median(price::DOUBLE) AS median_price, max(price) AS max_price,
       first(pricelist_id ORDER BY price, pricelist_id) AS cheapest_pricelist_id
FROM price_book_lines JOIN pricelists USING (pricelist_id)
GROUP BY ALL
HAVING list_count >= 2
