-- uses: order_verdicts
-- The accepted orders with what the customer owes for them.
SELECT *, round(goods_total + shipping_price, 2)::DECIMAL(28,2) AS order_total
FROM order_verdicts
WHERE status = 'accepted'
