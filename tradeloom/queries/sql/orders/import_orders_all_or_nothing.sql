-- uses: import_orders
WITH counts AS (
    SELECT message_id, count(status) AS order_count
    FROM inbox_messages LEFT JOIN import_orders USING (message_id)
    WHERE type = 'ORDER'
    GROUP BY ALL
), failures AS (
    SELECT * FROM import_orders
    WHERE status <> 'accepted'
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY client_order_ref) = 1
)
SELECT message_id, CASE WHEN order_count = 0 THEN 'empty' WHEN status IS NULL THEN 'done' ELSE 'error' END AS state,
       order_count, if(state = 'done', order_count, 0) AS orders_created, client_order_ref AS failed_ref,
       status AS reason, bad_row
FROM counts LEFT JOIN failures USING (message_id)
