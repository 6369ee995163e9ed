SELECT store, date_trunc('hour', called_at) - to_hours(hours_back) AS window_start, count(*) AS calls,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures, count(*) FILTER (status_code = 429) AS throttled,
       calls >= 5 AND failures * 4 >= calls AS alert
FROM (SELECT DISTINCT response_id, store, called_at, status_code, unnest(range(6)) AS hours_back FROM api_responses)
GROUP BY 1, 2
