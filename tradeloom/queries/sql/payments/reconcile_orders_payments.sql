-- uses: accepted_orders, stream_payments
WITH paid AS (
    SELECT partner_id, order_number AS order_ref, count(*) AS payments, sum(amount) AS amount
    FROM stream_payments
    GROUP BY ALL
), sides AS (
    SELECT partner_id, order_ref, order_total, coalesce(payments, 0) AS payment_count,
           coalesce(amount, 0)::DECIMAL(28,4) AS paid_total
    FROM (SELECT partner_id, client_order_ref AS order_ref, order_total FROM accepted_orders)
    FULL JOIN paid USING (partner_id, order_ref)
)
SELECT s.*,
       CASE WHEN order_total IS NULL THEN if(
                EXISTS (SELECT 1 FROM existing_orders e
                    WHERE e.partner_id = s.partner_id AND e.client_order_ref = s.order_ref),
                'earlier_order', 'no_order')
            WHEN payment_count = 0 THEN 'unpaid' WHEN paid_total = order_total THEN 'settled'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS status
FROM sides s
