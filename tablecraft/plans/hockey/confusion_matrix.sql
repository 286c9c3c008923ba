-- uses: decided_cases
SELECT actual, predicted, count(outscored) AS case_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted)
LEFT JOIN decided_cases
    ON isfinite(corsi_percentage)
    AND actual = outscored::INTEGER
    AND predicted = (corsi_percentage > 0.5)::INTEGER
GROUP BY actual, predicted
