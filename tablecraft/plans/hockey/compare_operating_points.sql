-- uses: decided_cases
WITH points AS (
    SELECT DISTINCT name, score,
        count(*) FILTER (outscored) OVER above / count(*) OVER above AS precision_score,
        count(*) FILTER (outscored) OVER above
            / nullif(count(*) FILTER (outscored) OVER (PARTITION BY name), 0) AS recall,
        count(*) FILTER (NOT outscored) OVER above
            / nullif(count(*) FILTER (NOT outscored) OVER (PARTITION BY name), 0) AS rate
    FROM (
        SELECT outscored, x_goals_percentage AS a, corsi_percentage AS b
        FROM decided_cases
        WHERE isfinite(a) AND isfinite(b)
    ) UNPIVOT (score FOR name IN (a, b))
    WINDOW above AS (PARTITION BY name ORDER BY score DESC)
),
wanted AS (
    SELECT arg_min(recall, score) AS recall_a
    FROM points
    WHERE name = 'a' AND precision_score >= 0.9
),
cost AS (
    SELECT recall_a, min(rate) AS false_positive_rate_a
    FROM wanted
    JOIN points ON name = 'a' AND recall >= recall_a
    GROUP BY recall_a
)
SELECT recall_a, false_positive_rate_a,
    max(score) AS threshold_b, arg_max(recall, score) AS recall_b
FROM cost
JOIN points ON name = 'b' AND rate >= false_positive_rate_a
GROUP BY recall_a, false_positive_rate_a
