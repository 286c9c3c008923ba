-- uses: refresh_win_history, refresh_goalie_history, matchup_training_table, matchup_scoring_table
SELECT 'win_history' AS output_name, count(*) AS row_count FROM refresh_win_history
UNION ALL SELECT 'goalie_history', count(*) FROM refresh_goalie_history
UNION ALL SELECT 'training_table', count(*) FROM matchup_training_table
UNION ALL SELECT 'scoring_table', count(*) FROM matchup_scoring_table
