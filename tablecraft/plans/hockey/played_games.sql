SELECT DISTINCT game_code, game_code::VARCHAR AS request_key
FROM team_games
WHERE situation = 'all' AND playoff_game = 0
