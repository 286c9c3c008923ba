WITH levels AS (
    SELECT base_level, quantile_cont(base_level, [0.25, 0.5, 0.75]) OVER () AS q,
        base_level BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9
            AS inside
    FROM bond_quotes
    WHERE isfinite(base_level)
)
SELECT count(*) AS value_count, max(q[1]) AS q1, max(q[2]) AS q2, max(q[3]) AS q3,
    min(base_level) FILTER (inside) AS lower_whisker,
    max(base_level) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM levels
