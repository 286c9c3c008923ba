-- uses: counted_shots
WITH recency AS (
    SELECT *, row_number() OVER (ORDER BY game_seconds DESC NULLS LAST, shot_id) AS lateness_rank
    FROM counted_shots
),
games AS (
    SELECT game_code, goalie_id, arg_min(goalie_name_for_shot, shot_id) AS goalie_name,
        arg_min(r.season, shot_id) AS season,
        arg_min(if(defends_home = 1, home_team_code, away_team_code), shot_id) AS team,
        arg_min(defends_home, shot_id) AS is_home,
        min(lateness_rank) AS latest, count(*) AS shots, sum(goal) AS goals
    FROM recency r
    GROUP BY game_code, goalie_id
),
figures AS (
    SELECT game_code, goalie_id, goalie_name, season, team, is_home,
        (season >= 2015 AND latest = min(latest) OVER (PARTITION BY game_code, team))::INTEGER
            AS last_in_net,
        sum(goals) OVER so_far / count(*) OVER so_far AS season_gaa,
        sum(shots - goals) OVER so_far / sum(shots) OVER so_far AS season_save_pct
    FROM games
    WINDOW so_far AS (PARTITION BY season, goalie_id ORDER BY game_code)
)
SELECT *,
    coalesce(
        lag(season_gaa) OVER so_far,
        (SELECT avg(season_gaa) FROM figures e WHERE e.season < f.season)
    ) AS before_gaa,
    coalesce(
        lag(season_save_pct) OVER so_far,
        (SELECT avg(season_save_pct) FROM figures e WHERE e.season < f.season)
    ) AS before_save_pct
FROM figures f
WINDOW so_far AS (PARTITION BY season, goalie_id ORDER BY game_code)
