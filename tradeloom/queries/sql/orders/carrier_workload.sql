-- uses: order_promised_dates
WITH days AS (
    SELECT carrier_ref, promised_at::DATE AS promised_day,
           count(DISTINCT (message_id, client_order_ref)) AS order_count,
           count(*) AS line_count, sum(quantity)::DECIMAL(28,3) AS units,
           count(DISTINCT (message_id, client_order_ref)) FILTER (is_short) AS backorders
    FROM order_promised_dates JOIN sales_order_lines USING (message_id, client_order_ref)
    GROUP BY ALL
)
SELECT d.*, (SELECT sum(e.order_count) FROM days e
             WHERE e.carrier_ref = d.carrier_ref AND d.promised_day - e.promised_day BETWEEN 0
             AND 6)::BIGINT AS orders_7_days
FROM days d
