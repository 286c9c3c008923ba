-- uses: counted_shots
SELECT season, goalie_id, count(DISTINCT game_no) AS games, count(*) AS shots_faced,
    sum(goal)::BIGINT AS goals_allowed, goals_allowed / games AS season_gaa,
    (shots_faced - goals_allowed) / shots_faced AS season_save_pct
FROM counted_shots
GROUP BY season, goalie_id
