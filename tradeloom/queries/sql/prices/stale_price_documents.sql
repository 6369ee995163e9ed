-- uses: written_chunks
SELECT customer_ref, doc_key, chunk_no, chunk_count, max(called_at) AS last_written_at
FROM written_chunks
WHERE chunk_no >= chunk_count
GROUP BY ALL
