-- uses: accepted_rows, available_to_promise
WITH demand AS (
    SELECT product_id, count(*) AS line_count, sum(quantity)::DECIMAL(28,3) AS ordered_qty
    FROM accepted_rows
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT product_id, sku, line_count, ordered_qty, available_qty,
       coalesce(list_sum([p.qty FOR p IN purchases IF p.qty > 0]), 0)::DECIMAL(28,3) AS incoming_qty,
       (ordered_qty - available_qty - incoming_qty)::DECIMAL(28,3) AS to_buy
FROM demand JOIN products USING (product_id) JOIN available_to_promise USING (product_id)
WHERE classification = 'stocked' AND to_buy > 0
