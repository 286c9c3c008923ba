-- uses: scheduled_games
SELECT team_code, count(*) AS mentions
FROM (SELECT unnest([team_away, team_home]) AS team_code FROM scheduled_games)
WHERE team_code IS NOT NULL AND team_code NOT IN (SELECT team FROM team_games)
GROUP BY team_code
