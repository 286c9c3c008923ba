SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
    SELECT column_name, CASE WHEN isfinite(value) THEN value END AS x
    FROM (SELECT COLUMNS('^(file_year|offense_code|lat|lng)$')::DOUBLE FROM crime_incidents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
