-- uses: adjustment_payloads, classify_write_results
SELECT b.message_id, batch_no, store, count(response_id) AS attempts, count(*) FILTER (outcome = 'ok') AS accepted,
       if(accepted > 0, 'Success', 'Fail') AS status,
       if(accepted > 0, 'Successfully updated stock', coalesce(arg_max(outcome, response_id), 'no_response')) AS message
FROM adjustment_payloads b
LEFT JOIN classify_write_results w
    ON w.kind = 'stock_write' AND w.message_id = b.message_id AND w.request_key = batch_no::VARCHAR
GROUP BY b.message_id, batch_no, store
