-- uses: validate_price_cache
SELECT pricelist_id, sku, carrier_ref, min(l.line_id) AS line_id, arg_min(fixed_price, l.line_id) AS price,
       count(*) - 1 AS shadowed_lines, count(DISTINCT fixed_price) > 1 AS conflicting
FROM member_price_lines l JOIN validate_price_cache USING (pricelist_id)
WHERE status = 'ok'
GROUP BY ALL
