-- uses: played_games, game_results
SELECT game_code,
    if(game_code > ALL (SELECT game_code FROM game_results), 'new', 'gap') AS reason,
    (SELECT count(*) FROM feed_responses r WHERE feed = 'game' AND r.request_key = g.request_key)
        AS attempts
FROM played_games g
WHERE game_code NOT IN (SELECT game_code FROM game_results)
