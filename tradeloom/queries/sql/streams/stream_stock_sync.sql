-- uses: judged_feed_rows
-- Each SKU's rows are replayed one by one; the running state is [stock, adjustments].
WITH turns AS (
    SELECT * FROM judged_feed_rows QUALIFY row_idx = max(row_idx) OVER (PARTITION BY message_id, sku)
), histories AS (
    SELECT store, sku, variant_gid, current_stock AS opening_stock, max(message_id) AS last_message_id,
           list([wanted, (sync_mode = 'changed')::BIGINT, (colour = 'Unlimited')::BIGINT] ORDER BY message_id) AS steps
    FROM turns
    WHERE status <> 'FAILED'
    GROUP BY ALL
), replayed AS (
    SELECT *, list_reduce(list_prepend([opening_stock, 0], steps), lambda state, step:
               CASE WHEN step[2] = 1 AND step[1] = state[1] THEN state
                    WHEN step[2] = 1 AND step[3] = 1 THEN [0, state[2] + 1]
                    ELSE [step[1], state[2] + 1] END) AS outcome
    FROM histories
)
SELECT store, sku, variant_gid, opening_stock, outcome[1] AS final_stock, outcome[2] AS adjustments, last_message_id
FROM replayed
