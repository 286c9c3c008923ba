WITH shares AS (
    SELECT feature, gain * row_count / sum(gain * row_count) OVER (PARTITION BY tree) AS share
    FROM forest_splits
)
SELECT feature, sum(share) / (SELECT count(DISTINCT tree) FROM forest_splits) AS importance,
    count(*) AS split_count,
    row_number() OVER (ORDER BY sum(share) DESC, feature) AS importance_rank
FROM shares
GROUP BY feature
