-- uses: usable_quotes, level_priors
SELECT q.quote_id, q.source_file,
    (coalesce(sum(d.base_level), 0) + 20 * (SELECT mean FROM level_priors))
        / (count(d.base_level) + 20) AS te_mean,
    coalesce(median(d.base_level), (SELECT median FROM level_priors)) AS te_median,
    coalesce(min(d.base_level), (SELECT lowest FROM level_priors)) AS te_min,
    coalesce(max(d.base_level), (SELECT highest FROM level_priors)) AS te_max,
    count(DISTINCT d.base_level) / greatest(count(d.base_level), 1) AS te_nunique
FROM usable_quotes q
LEFT JOIN (SELECT * FROM usable_quotes WHERE is_training) d
    ON d.issuer IS NOT DISTINCT FROM q.issuer
    AND d.rating IS NOT DISTINCT FROM q.rating
    AND d.fold <> if(q.is_training, q.fold, -1)
GROUP BY q.quote_id, q.source_file
