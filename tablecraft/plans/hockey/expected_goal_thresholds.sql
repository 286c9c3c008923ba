-- uses: decided_cases
SELECT DISTINCT x_goals_percentage AS threshold, count(*) OVER above AS predicted_count,
    count(*) FILTER (outscored) OVER above / predicted_count AS precision_score,
    count(*) FILTER (outscored) OVER above / nullif(count(*) FILTER (outscored) OVER (), 0)
        AS true_positive_rate,
    count(*) FILTER (NOT outscored) OVER above / nullif(count(*) FILTER (NOT outscored) OVER (), 0)
        AS false_positive_rate,
    coalesce(true_positive_rate, 0) AS recall_score
FROM decided_cases
WHERE isfinite(x_goals_percentage)
WINDOW above AS (ORDER BY x_goals_percentage DESC)
