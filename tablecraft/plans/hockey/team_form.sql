-- uses: team_moving_averages
SELECT *
FROM (
    SELECT team, game_date, statistic, 'before' AS moment,
        round_even(ewma_before * 100, 0) / 100 AS value
    FROM team_moving_averages
    UNION ALL
    SELECT team, game_date, statistic, 'after', rolling_mean FROM team_moving_averages
) PIVOT (
    max(value) AS avg FOR statistic IN (
        'goals_for', 'goals_against', 'penalties_for', 'penalties_against',
        'shots_on_goal_for', 'shots_on_goal_against', 'x_goals_for', 'x_goals_against',
        'hits_for', 'hits_against', 'corsi_percentage', 'x_goals_percentage', 'points_from_game'
    )
)
