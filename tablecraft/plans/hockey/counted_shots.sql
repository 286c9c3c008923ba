SELECT *, trunc(goalie_id_for_shot)::BIGINT AS goalie_id,
    concat(season, is_playoff_game, game_no)::BIGINT AS game_code,
    if(is_home_team = 1, 0, 1) AS defends_home
FROM shots
WHERE is_playoff_game = 0 AND shot_was_on_goal = 1 AND shot_on_empty_net = 0
    AND goalie_name_for_shot IS NOT NULL
    AND goalie_id_for_shot > 0 AND isfinite(goalie_id_for_shot)
