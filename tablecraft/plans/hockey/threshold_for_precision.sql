-- uses: expected_goal_thresholds
SELECT threshold, predicted_count, precision_score, recall_score
FROM expected_goal_thresholds
WHERE precision_score >= 0.9
ORDER BY threshold
LIMIT 1
