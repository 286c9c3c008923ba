SELECT season, situation, x_goals_percentage, corsi_percentage,
    goals_for > goals_against AS outscored
FROM team_games
WHERE isfinite(goals_for) AND isfinite(goals_against) AND goals_for <> goals_against
