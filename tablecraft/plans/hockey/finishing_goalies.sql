-- uses: refresh_goalie_history
SELECT *, if(is_home = 1, 'HOME', 'AWAY') AS home_or_away
FROM refresh_goalie_history
WHERE last_in_net = 1
