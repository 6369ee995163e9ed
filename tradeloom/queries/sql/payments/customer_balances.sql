-- uses: accepted_orders, stream_payments
WITH entries AS (
    SELECT partner_id, received_at::DATE AS day, order_total AS debit, 0 AS credit FROM accepted_orders
    UNION ALL
    SELECT partner_id, booked_at::DATE, 0, amount FROM stream_payments
)
SELECT partner_id, day, sum(debit)::DECIMAL(28,4) AS ordered, sum(credit)::DECIMAL(28,4) AS paid,
       sum(sum(debit - credit)) OVER (PARTITION BY partner_id ORDER BY day)::DECIMAL(28,4) AS balance
FROM entries
GROUP BY partner_id, day
