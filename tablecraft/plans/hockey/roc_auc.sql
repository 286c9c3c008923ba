-- uses: decided_cases
SELECT score_name, count(*) FILTER (outscored) AS positives,
    count(*) FILTER (NOT outscored) AS negatives,
    (sum(middle_rank) FILTER (outscored) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT score_name, outscored, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM decided_cases UNPIVOT (score FOR score_name IN (x_goals_percentage, corsi_percentage))
    WHERE isfinite(score)
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
)
GROUP BY score_name
