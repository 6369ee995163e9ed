-- uses: order_rows, product_aliases
WITH typed AS (
    SELECT sku, upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')) AS plain, count(*) AS line_count
    FROM order_rows
    WHERE NOT malformed AND sku <> '' AND product_id IS NULL
    GROUP BY ALL
), catalogue AS (
    SELECT product_id, upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')) AS plain FROM products
), hits AS (
    SELECT sku, 1 AS rule, product_id FROM typed JOIN product_aliases ON name = sku
    UNION ALL
    SELECT sku, 2 + levenshtein(t.plain, c.plain), product_id
    FROM typed t, catalogue c
    WHERE t.plain <> '' AND c.plain <> '' AND levenshtein(t.plain, c.plain) <= 1
), best AS (
    SELECT * FROM hits QUALIFY rule = min(rule) OVER (PARTITION BY sku)
)
SELECT sku, line_count, coalesce(['alias', 'spelling', 'one_edit'][rule], 'none') AS match_kind,
       count(DISTINCT best.product_id) AS candidates, min(best.product_id) AS product_id
FROM typed LEFT JOIN best USING (sku)
GROUP BY ALL
