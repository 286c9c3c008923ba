-- uses: decided_cases
SELECT situation, is_inclusive, count(*) AS case_count,
    avg((outscored = predicted)::INTEGER) AS accuracy,
    coalesce(avg(outscored::INTEGER) FILTER (predicted), 0) AS precision_score,
    coalesce(avg(predicted::INTEGER) FILTER (outscored), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
        AS f1_score
FROM (
    SELECT situation, outscored, unnest([false, true]) AS is_inclusive,
        unnest([corsi_percentage > 0.5, corsi_percentage >= 0.5]) AS predicted
    FROM decided_cases
    WHERE isfinite(corsi_percentage)
)
GROUP BY situation, is_inclusive
