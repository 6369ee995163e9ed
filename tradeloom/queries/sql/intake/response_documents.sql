-- Each stored response once, with its body as JSON if that is a valid object.
SELECT *, status_code IS DISTINCT FROM 200 AS http_error,
       CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS document
FROM (SELECT DISTINCT * FROM api_responses)
