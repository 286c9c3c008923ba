-- uses: usable_quotes, level_priors
WITH cells AS (
    SELECT quote_id, is_training, if(is_training, fold, -1) AS own_fold, base_level, feature, value
    FROM (
        SELECT quote_id, is_training, fold, base_level,
            coalesce('=' || COLUMNS('issuer|sector|rating|is_callable|is_putable'), 'null'),
            CASE
                WHEN NOT isnan(COLUMNS('coupon|pay_frequency|prc'))
                THEN (COLUMNS('coupon|pay_frequency|prc') + 0)::VARCHAR
            END
        FROM usable_quotes
    ) UNPIVOT INCLUDE NULLS (
        value FOR feature IN (COLUMNS(* EXCLUDE (quote_id, is_training, fold, base_level)))
    )
),
donated AS (
    SELECT v.feature, v.value, v.own_fold, if(d.own_fold <> v.own_fold, d.base_level, NULL) AS y
    FROM (SELECT DISTINCT feature, value, own_fold FROM cells) v
    JOIN cells d USING (feature, value)
    WHERE d.is_training
),
donors AS (
    SELECT feature, value, own_fold, count(*) AS labelled, count(y) AS n, sum(y) AS total,
        median(y) AS middle, min(y) AS low, max(y) AS high, count(DISTINCT y) AS different
    FROM donated
    GROUP BY feature, value, own_fold
),
richness AS (SELECT feature, count(DISTINCT value) >= 9 AS is_rich FROM cells GROUP BY feature)
SELECT quote_id, feature,
    (coalesce(total, 0) + 20 * (SELECT mean FROM level_priors)) / (coalesce(n, 0) + 20) AS te_mean,
    coalesce(middle, (SELECT median FROM level_priors)) AS te_median,
    if(is_rich, coalesce(low, (SELECT lowest FROM level_priors)), NULL) AS te_min,
    if(is_rich, coalesce(high, (SELECT highest FROM level_priors)), NULL) AS te_max,
    if(is_rich, coalesce(different / nullif(n, 0), 0), NULL) AS te_nunique,
    if(is_rich, coalesce(labelled, 0), NULL) AS label_count
FROM cells
LEFT JOIN donors USING (feature, value, own_fold)
JOIN richness USING (feature)
