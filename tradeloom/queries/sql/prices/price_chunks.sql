-- uses: price_book_lines
WITH skus AS (
    SELECT pricelist_id, sku, count(*) AS price_count,
           '{' || string_agg(to_json(carrier_ref) || ':' || price, ',' ORDER BY carrier_ref) || '}' AS carriers,
           (row_number() OVER (PARTITION BY pricelist_id ORDER BY sku) - 1) // 400 AS chunk_no
    FROM price_book_lines
    GROUP BY pricelist_id, sku
)
SELECT pricelist_id, chunk_no::INT AS chunk_no, min(sku) AS first_sku, max(sku) AS last_sku, count(*)::INT AS sku_count,
       sum(price_count)::BIGINT AS price_count,
       '{' || string_agg(to_json(sku) || ':' || carriers, ',' ORDER BY sku) || '}' AS prices
FROM skus
GROUP BY pricelist_id, chunk_no
