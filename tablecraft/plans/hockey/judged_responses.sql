SELECT *,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
        WHEN feed NOT IN ('game', 'schedule', 'odds') THEN 'unknown_feed'
        WHEN json_type(document) = if(feed = 'game', 'OBJECT', 'ARRAY') THEN 'parsed'
        ELSE 'malformed'
    END AS verdict
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM feed_responses)
