-- uses: written_chunks
WITH editions AS (
    SELECT *, try_cast(document ->> '$.data.metafieldsSet.metafields[0].value' AS JSON) AS chunk
    FROM written_chunks
    QUALIFY response_id = max(response_id) OVER (PARTITION BY customer_ref, doc_key)
), skus AS (
    SELECT customer_ref, pricelist_id, response_id,
           unnest(map_entries(try_cast(chunk AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))))) AS entry
    FROM editions
), carriers AS (
    SELECT * EXCLUDE (entry), entry.key AS sku, unnest(map_entries(entry.value)) AS offer FROM skus
), published AS (
    SELECT customer_ref, pricelist_id, sku, offer.key AS carrier_ref,
           arg_max(try_cast(offer.value AS DECIMAL(18,4)), response_id) AS published_price
    FROM carriers
    GROUP BY ALL
    HAVING published_price IS NOT NULL
)
SELECT customer_ref, sku, carrier_ref, published_price, price AS current_price,
       CASE WHEN price IS NULL THEN 'withdrawn' WHEN price = published_price THEN 'same'
            WHEN price > published_price THEN 'raised' ELSE 'lowered' END AS change
FROM published LEFT JOIN price_book_lines USING (pricelist_id, sku, carrier_ref)
