-- uses: member_price_lines
WITH counts AS (
    SELECT pricelist_id, count(line_id) AS line_count, count(line_id) FILTER (fixed_price IS NULL) AS missing_prices,
           count(line_id) FILTER (coalesce(carrier_ref, '') = '') AS bad_carriers,
           count(line_id) FILTER (sku IS NULL) AS null_skus
    FROM pricelists LEFT JOIN member_price_lines USING (pricelist_id)
    GROUP BY ALL
)
SELECT pricelist_id,
       CASE WHEN missing_prices > 0 THEN 'incomplete' WHEN line_count = 0 THEN 'empty'
            WHEN bad_carriers > 0 THEN 'bad_carrier' WHEN null_skus > 0 THEN 'null_sku' ELSE 'ok' END AS status,
       * EXCLUDE (pricelist_id)
FROM counts
