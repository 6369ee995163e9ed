-- uses: regional_marks
SELECT region, date_trunc('hour', date_added) AS hour_start, count(*) AS marks,
       count(DISTINCT (product_id, date_added)) AS changes, count(DISTINCT product_id) AS product_count
FROM regional_marks
WHERE date_added IS NOT NULL
GROUP BY ALL
