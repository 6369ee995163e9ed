-- uses: accepted_rows
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT message_id, client_order_ref, product_id FROM accepted_rows)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS orders_a, b.baskets AS orders_b
    FROM items a JOIN items b USING (message_id, client_order_ref)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, together * (SELECT count(*) FROM accepted_orders) / (orders_a * orders_b) AS lift
FROM pairs
WHERE together >= 3
