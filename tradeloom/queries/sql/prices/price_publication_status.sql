-- uses: classify_write_results
WITH writes AS (
    SELECT *, try_cast(regexp_extract(request_key, '^pricing_(0|[1-9][0-9]*)$', 1) AS INT) AS chunk_no
    FROM classify_write_results
    WHERE kind = 'price_write'
)
SELECT message_id,
       count(DISTINCT chunk_no) FILTER (outcome = 'ok') AS chunks_stored,
       count(DISTINCT chunk_no) - chunks_stored AS chunks_failed,
       count(*) FILTER (outcome = 'ok' AND request_key = 'pricing_master') > 0 AS manifest_stored,
       CASE WHEN count(outcome) = 0 THEN 'no_answer'
            WHEN manifest_stored THEN if(chunks_stored = max(chunk_no) + 1, 'complete', 'chunks_missing')
            ELSE if(chunks_stored = 0, 'nothing_stored', 'manifest_missing') END AS status
FROM inbox_messages LEFT JOIN writes USING (message_id)
WHERE type = 'PRICE'
GROUP BY message_id
