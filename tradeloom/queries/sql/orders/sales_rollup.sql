-- uses: sales_order_lines
WITH lines AS (
    SELECT l.*, store, date_trunc('month', received_at)::DATE AS month_start, brand,
           quantity::DECIMAL(19,3) * price_unit AS amount
    FROM sales_order_lines l JOIN inbox_messages USING (message_id) JOIN products USING (product_id)
)
SELECT (3 - grouping(store) - grouping(month_start) - grouping(brand))::INT AS depth, store, month_start, brand,
       count(DISTINCT (message_id, client_order_ref)) AS order_count, sum(quantity)::DECIMAL(28,3) AS units,
       sum(amount) AS revenue, coalesce(sum(amount) FILTER (is_short), 0) AS short_revenue
FROM lines
GROUP BY ROLLUP (store, month_start, brand)
HAVING count(*) > 0
