-- uses: team_timeline, finishing_goalies
WITH goalies AS (SELECT * FROM finishing_goalies WHERE season >= 2020),
teams AS (SELECT * FROM team_timeline WHERE games_played > 7),
untended AS (SELECT * FROM teams ANTI JOIN goalies USING (game_code, team, home_or_away)),
sides AS (
    SELECT side,
        (SELECT count(DISTINCT game_code) FROM goalies WHERE home_or_away = side) AS goalie_games,
        (SELECT count(*) FROM teams WHERE home_or_away = side) AS team_rows,
        (SELECT count(*) FROM untended WHERE home_or_away = side) AS missing_goalie
    FROM (VALUES ('HOME'), ('AWAY')) s (side)
)
SELECT side AS home_or_away, goalie_games,
    min(goalie_games) OVER () = max(goalie_games) OVER () AS counts_match,
    team_rows, missing_goalie, missing_goalie > 1 AS over_tolerance
FROM sides
