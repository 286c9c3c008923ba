-- uses: judged_responses, played_games
SELECT game_code, response_id,
    document ->> '$.awayTeam.abbrev' AS away_team,
    TRY_CAST(regexp_extract(json_extract(document, '$.awayTeam.score'), '^-?\d+$') AS INTEGER)
        AS away_score,
    document ->> '$.homeTeam.abbrev' AS home_team,
    TRY_CAST(regexp_extract(json_extract(document, '$.homeTeam.score'), '^-?\d+$') AS INTEGER)
        AS home_score,
    (home_score >= away_score)::INTEGER AS home_win
FROM played_games
JOIN judged_responses USING (request_key)
WHERE feed = 'game' AND verdict = 'parsed'
QUALIFY row_number() OVER (PARTITION BY game_code ORDER BY fetched_at DESC, response_id DESC) = 1
