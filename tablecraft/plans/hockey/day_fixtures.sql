-- uses: scheduled_games
SELECT DISTINCT team_away, team_home,
    team_away IN (SELECT team FROM team_games) AS away_known,
    team_home IN (SELECT team FROM team_games) AS home_known
FROM scheduled_games
WHERE day_text = '3/5/2024' AND team_away IS NOT NULL AND team_home IS NOT NULL
