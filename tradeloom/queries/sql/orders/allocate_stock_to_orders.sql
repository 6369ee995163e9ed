-- uses: sales_order_lines
WITH demand AS (
    SELECT message_id, line_ref, product_id, quantity, available_qty,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY message_id, line_ref)::DECIMAL(28,3) AS demand_to_date
    FROM sales_order_lines JOIN products USING (product_id) JOIN available_to_promise USING (product_id)
    WHERE quantity > 0 AND classification = 'stocked'
), incoming AS (
    SELECT product_id, purchase.due, sum(purchase.qty) OVER (PARTITION BY product_id ORDER BY purchase.due) AS received
    FROM (SELECT product_id, unnest(purchases) AS purchase FROM products)
    WHERE purchase.due IS NOT NULL AND purchase.qty > 0
), covered AS (
    SELECT d.*, (SELECT min(due) FROM incoming i
                 WHERE i.product_id = d.product_id AND d.demand_to_date > d.available_qty
                   AND d.available_qty + i.received >= d.demand_to_date) AS covered_at
    FROM demand d
)
SELECT message_id, line_ref, product_id, demand_to_date,
       (least(demand_to_date, available_qty) - least(demand_to_date - quantity, available_qty))::DECIMAL(28,3)
           AS allocated_qty,
       CASE WHEN allocated_qty = quantity THEN 'stock' WHEN covered_at IS NULL THEN 'none' ELSE 'purchase' END AS cover,
       covered_at
FROM covered
