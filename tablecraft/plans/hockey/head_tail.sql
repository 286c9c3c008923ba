SELECT table_end, row_number() OVER (PARTITION BY table_end ORDER BY shot_id)::INTEGER AS place_no,
    shot_id, season, game_no, goalie_name_for_shot, goal
FROM (
    (SELECT 'head' AS table_end, * FROM shots ORDER BY shot_id LIMIT 3)
    UNION ALL
    (SELECT 'tail', * FROM shots ORDER BY shot_id DESC LIMIT 3)
)
