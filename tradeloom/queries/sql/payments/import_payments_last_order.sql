-- uses: import_payments
WITH sound AS (
    SELECT *, bool_and(regexp_full_match(order_number, '[0-9]{1,18}')) OVER (PARTITION BY message_id) AS all_numbers,
           count(*) FILTER (status = 'created') OVER (PARTITION BY message_id) AS bookable
    FROM import_payments
    WHERE status <> 'malformed'
)
SELECT message_id, order_number, partner_id, currency_id, amount,
       bookable - (status = 'created')::INT AS orders_left_unpaid
FROM sound
QUALIFY row_number() OVER (
    PARTITION BY message_id ORDER BY if(all_numbers, try_cast(order_number AS BIGINT), 0) DESC, order_number DESC
) = 1
