SELECT *,
    CASE sign(goals_for - goals_against) WHEN 1 THEN 'WIN' WHEN -1 THEN 'LOSS' WHEN 0 THEN 'TIE' END
        AS outcome,
    CASE outcome WHEN 'WIN' THEN 2 WHEN 'TIE' THEN 1 ELSE 0 END AS points_from_game,
    row_number() OVER (PARTITION BY team, season ORDER BY game_date) AS games_played
FROM (
    SELECT row_id, team, game_date, game_code, season, home_or_away,
        CASE
            WHEN NOT isnan(COLUMNS('_(for|against|percentage)$'))
            THEN COLUMNS('_(for|against|percentage)$')
        END
    FROM team_games
    WHERE situation = 'all' AND playoff_game = 0 AND season >= 2020
    QUALIFY row_number() OVER (PARTITION BY team, game_date ORDER BY row_id) = 1
)
