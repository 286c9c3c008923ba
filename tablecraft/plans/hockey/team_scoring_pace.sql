-- uses: team_timeline
SELECT team, game_date,
    CASE WHEN goals_for IS NOT NULL THEN sum(goals_for) OVER so_far END AS season_goals,
    avg(goals_for) OVER so_far AS goals_for_per_game,
    avg(x_goals_for) OVER so_far AS x_goals_for_per_game
FROM team_timeline
WINDOW so_far AS (PARTITION BY team, season ORDER BY game_date)
