-- uses: regional_marks
WITH counts AS (
    SELECT region, product_id, count(*) AS approx_marks,
           sum(count(*)) OVER (PARTITION BY region)::BIGINT AS region_marks
    FROM regional_marks
    GROUP BY region, product_id
)
SELECT * FROM counts WHERE approx_marks >= 0.002 * region_marks
