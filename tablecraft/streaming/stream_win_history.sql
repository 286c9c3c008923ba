-- uses: game_results
SELECT * FROM game_results
