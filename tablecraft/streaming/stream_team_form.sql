-- uses: team_timeline
SELECT team, max(game_date) AS last_game_date, arg_max(game_code, game_date) AS last_game_code,
    count(*)::INTEGER AS games_in_form,
    avg(COLUMNS('^(goals_.*|penalties_.*|.*_percentage)$')) AS "\1_avg"
FROM (
    SELECT * FROM team_timeline
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY game_date DESC) <= 7
)
GROUP BY team
