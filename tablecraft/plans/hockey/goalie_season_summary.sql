-- uses: counted_shots
SELECT season, goalie_id, count(*) AS games, count(DISTINCT team) AS teams,
    sum(shots)::BIGINT AS shots_faced, min(goals) AS fewest_goals, median(goals) AS median_goals,
    avg(goals) AS mean_goals, max(goals) AS most_goals
FROM (
    SELECT season, goalie_id, count(*) AS shots, sum(goal)::BIGINT AS goals,
        arg_min(if(defends_home = 1, home_team_code, away_team_code), shot_id) AS team
    FROM counted_shots
    GROUP BY season, goalie_id, game_code
)
GROUP BY season, goalie_id
