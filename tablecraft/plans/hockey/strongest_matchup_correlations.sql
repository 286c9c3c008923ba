-- uses: matchup_feature_values, matchup_feature_screening
WITH leaders AS (
    SELECT feature, row_number() OVER (ORDER BY strength_rank, feature)::INTEGER AS place
    FROM matchup_feature_screening
    WHERE correlation IS NOT NULL
    QUALIFY place <= 20
),
cells AS (SELECT * FROM matchup_feature_values JOIN leaders USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b,
    if(right(a.feature, 4) = right(b.feature, 4), right(a.feature, 4), 'mixed') AS side,
    a.place AS rank_a, b.place AS rank_b, count(a.x + b.x) AS pair_count,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a
JOIN cells b USING (game_code)
GROUP BY ALL
