SELECT column_name, bool_or(missing) AS has_null, count(*) FILTER (missing) AS null_count,
    100 * null_count / count(*) AS null_pct
FROM (
    SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
    FROM bike_trips
) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
