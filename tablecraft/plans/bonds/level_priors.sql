-- uses: usable_quotes
SELECT avg(base_level) AS mean, median(base_level) AS median,
    min(base_level) AS lowest, max(base_level) AS highest
FROM usable_quotes
WHERE is_training
