-- uses: day_fixtures, team_standings, team_form, finishing_goalies
WITH latest_games AS (
    SELECT team, game_date, games_played, points_per_game FROM team_standings
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY game_date DESC) = 1
),
latest_goalies AS (
    SELECT * FROM finishing_goalies WHERE season >= 2020
    QUALIFY row_number() OVER (PARTITION BY team, home_or_away ORDER BY game_code DESC) = 1
),
sides AS (
    SELECT team, home_or_away, COLUMNS('_avg$'), points_per_game,
        season_gaa AS goalie_gaa, season_save_pct AS goalie_save_pct
    FROM latest_games
    JOIN team_form USING (team, game_date)
    JOIN latest_goalies USING (team)
    WHERE games_played > 7 AND moment = 'after'
)
SELECT team_away, team_home,
    COLUMNS(h.* EXCLUDE (team, home_or_away)) AS "\0_home",
    COLUMNS(a.* EXCLUDE (team, home_or_away)) AS "\0_away",
    h.penalties_for_avg + a.penalties_against_avg AS penalties_for_total,
    h.penalties_against_avg + a.penalties_for_avg AS penalties_against_total
FROM day_fixtures
JOIN sides h ON h.team = team_home AND h.home_or_away = 'HOME'
JOIN sides a ON a.team = team_away AND a.home_or_away = 'AWAY'
