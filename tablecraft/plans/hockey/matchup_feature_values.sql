-- uses: matchup_training_table
SELECT game_code, home_win, feature, x
FROM matchup_training_table UNPIVOT INCLUDE NULLS (
    x FOR feature IN (COLUMNS(* EXCLUDE (game_code, team_home, team_away, home_win)))
)
WHERE home_win IS NOT NULL
