-- uses: batch_outcomes
-- The numbered item and batch lines of both audit logs.
WITH lines AS (
    SELECT *, false AS is_batch, row_idx AS place,
           CASE status WHEN 'Pending Update' THEN 'Pending update' WHEN 'No Change' THEN 'No update needed'
                       ELSE reason END AS message
    FROM sync_items LEFT JOIN normalize_remote_ids USING (variant_gid)
    UNION ALL BY NAME
    SELECT message_id, sync_mode, true AS is_batch, batch_no AS place, status, message
    FROM batch_outcomes JOIN storefronts USING (store)
)
SELECT lines.*, row_number() OVER (PARTITION BY message_id ORDER BY is_batch, place)::INT AS line_no,
       received_at AS logged_at, CASE WHEN is_batch THEN 'BATCH' END AS filler
FROM lines JOIN inbox_messages USING (message_id)
