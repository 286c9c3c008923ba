-- uses: matchup_feature_values
SELECT feature, count(x) AS pair_count, nullif(corr(x, home_win), 'NaN'::DOUBLE) AS correlation,
    CASE
        WHEN correlation IS NOT NULL
        THEN rank() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST)::INTEGER
    END AS strength_rank,
    coalesce(abs(correlation) > 0.01, false) AS selected
FROM matchup_feature_values
GROUP BY feature
