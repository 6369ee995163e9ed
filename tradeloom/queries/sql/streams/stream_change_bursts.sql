-- uses: regional_marks
WITH gaps AS (
    SELECT *, date_added - lag(date_added) OVER (PARTITION BY product_id, region ORDER BY date_added) AS gap
    FROM regional_marks
    WHERE date_added IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY product_id, region ORDER BY date_added)
        AS burst
    FROM gaps
)
SELECT product_id, region, min(date_added) AS burst_start, max(date_added) AS burst_end, count(*) AS marks
FROM numbered
GROUP BY product_id, region, burst
