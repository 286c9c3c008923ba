-- uses: game_results
SELECT * EXCLUDE (response_id) FROM game_results
