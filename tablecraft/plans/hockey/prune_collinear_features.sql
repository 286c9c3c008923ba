-- uses: matchup_feature_values, matchup_feature_screening
WITH leaders AS (
    SELECT feature, correlation AS target_correlation,
        row_number() OVER (ORDER BY s.strength_rank, feature)::INTEGER AS place
    FROM matchup_feature_screening s
    WHERE correlation IS NOT NULL
    QUALIFY place <= 20
),
cells AS (SELECT * FROM matchup_feature_values JOIN leaders USING (feature)),
twins AS (
    SELECT a.feature, b.feature AS stronger, b.place AS stronger_place
    FROM cells a
    JOIN cells b ON a.game_code = b.game_code AND b.place < a.place
        AND right(a.feature, 5) = right(b.feature, 5)
    GROUP BY ALL
    HAVING abs(nullif(corr(a.x, b.x), 'NaN'::DOUBLE)) > 0.85
)
SELECT feature, place AS strength_rank, target_correlation,
    arg_min(stronger, stronger_place) AS duplicate_of, duplicate_of IS NULL AS kept
FROM leaders
LEFT JOIN twins USING (feature)
GROUP BY feature, place, target_correlation
