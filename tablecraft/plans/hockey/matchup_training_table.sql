-- uses: team_timeline, team_standings, team_form, finishing_goalies
WITH standings AS (
    SELECT team, game_date, won,
        lag(s.points_per_game) OVER (PARTITION BY team, season ORDER BY game_date)
            AS points_per_game
    FROM team_standings s
),
sides AS (
    SELECT game_code, home_or_away, team, won, COLUMNS('_avg$'), points_per_game,
        before_gaa AS goalie_gaa, before_save_pct AS goalie_save_pct
    FROM team_timeline
    JOIN standings USING (team, game_date)
    JOIN team_form USING (team, game_date)
    JOIN finishing_goalies USING (game_code, team, home_or_away)
    WHERE games_played > 7 AND moment = 'before'
    QUALIFY row_number() OVER (PARTITION BY game_code, home_or_away ORDER BY row_id) = 1
)
SELECT game_code, h.team AS team_home, a.team AS team_away, h.won AS home_win,
    COLUMNS(h.* EXCLUDE (game_code, home_or_away, team, won)) AS "\0_home",
    COLUMNS(a.* EXCLUDE (game_code, home_or_away, team, won)) AS "\0_away"
FROM sides h
JOIN sides a USING (game_code)
WHERE h.home_or_away = 'HOME' AND a.home_or_away = 'AWAY'
