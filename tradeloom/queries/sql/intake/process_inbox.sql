-- uses: order_verdicts, import_payments, price_request_outcomes, sync_items
WITH results AS (
    SELECT message_id, status = 'accepted' AS good FROM order_verdicts
    UNION ALL SELECT message_id, status = 'created' FROM import_payments
    UNION ALL SELECT message_id, status = 'ok' FROM price_request_outcomes
    UNION ALL SELECT message_id, status <> 'FAILED' FROM sync_items
), tallies AS (
    SELECT message_id,
           CASE WHEN type = 'ORDER' THEN 'orders' WHEN type = 'PAYMENT' THEN 'payments'
                WHEN type = 'PRICE' THEN 'prices'
                WHEN type = 'STOCK' AND sync_mode IN ('changed', 'full') THEN sync_mode || '_sync'
                ELSE 'unrouted' END AS flow,
           count(*) FILTER (good) AS succeeded, count(*) FILTER (NOT good) AS failed
    FROM inbox_messages LEFT JOIN storefronts USING (store) LEFT JOIN results USING (message_id)
    GROUP BY ALL
)
SELECT message_id, flow,
       CASE WHEN succeeded = 0 AND failed = 0 THEN 'skipped' WHEN failed = 0 THEN 'done'
            WHEN succeeded = 0 THEN 'error' ELSE 'partial' END AS state,
       succeeded, failed
FROM tallies
