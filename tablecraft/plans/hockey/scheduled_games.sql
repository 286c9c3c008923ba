-- uses: judged_responses
SELECT entry ->> 'DATE' AS day_text,
    regexp_replace(entry ->> 'AWAY', '^UTH$', 'UTA') AS team_away,
    regexp_replace(entry ->> 'HOME', '^UTH$', 'UTA') AS team_home
FROM (
    SELECT unnest(json_extract(last(document ORDER BY fetched_at, response_id), '$[*]')) AS entry
    FROM judged_responses
    WHERE feed = 'schedule' AND verdict = 'parsed'
    GROUP BY request_key
)
