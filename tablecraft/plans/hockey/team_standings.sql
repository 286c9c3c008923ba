-- uses: team_timeline, game_results
SELECT team, game_date, game_code, season, home_or_away, outcome, points_from_game, games_played,
    count(*) FILTER (outcome = 'WIN') OVER so_far AS season_wins,
    count(*) FILTER (outcome = 'TIE') OVER so_far AS season_ties,
    sum(points_from_game) OVER so_far::BIGINT AS season_points,
    season_points / games_played AS points_per_game,
    CASE home_or_away WHEN 'HOME' THEN home_win WHEN 'AWAY' THEN 1 - home_win END AS won
FROM team_timeline
LEFT JOIN game_results USING (game_code)
WINDOW so_far AS (PARTITION BY team, season ORDER BY game_date)
