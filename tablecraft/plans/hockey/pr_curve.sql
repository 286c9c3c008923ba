-- uses: expected_goal_thresholds
SELECT threshold, precision_score, recall_score FROM expected_goal_thresholds
