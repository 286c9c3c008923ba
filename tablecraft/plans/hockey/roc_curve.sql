-- uses: expected_goal_thresholds
SELECT threshold, false_positive_rate, true_positive_rate FROM expected_goal_thresholds
