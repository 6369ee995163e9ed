WITH numbers AS (
    SELECT backend_id, try_cast(external_id AS BIGINT) AS number, count(*) AS copies
    FROM inbox_messages
    WHERE type IS DISTINCT FROM 'PRICE' AND regexp_full_match(external_id, '[0-9]{1,18}')
    GROUP BY ALL
), neighbours AS (
    SELECT *, lead(number) OVER (PARTITION BY backend_id ORDER BY number) AS next_number FROM numbers
)
SELECT backend_id, number + 1 AS first_number, next_number - 1 AS last_number, 'gap' AS finding,
       next_number - number - 1 AS messages
FROM neighbours
WHERE next_number > number + 1
UNION ALL
SELECT backend_id, number, number, 'repeat', copies FROM numbers WHERE copies > 1
