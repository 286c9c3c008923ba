SELECT band, column_name, count(*) AS row_count, avg(missing::INTEGER) AS null_share
FROM (
    SELECT
        (100 * (rank() OVER (ORDER BY i.file_year, i.incident_number) - 1) // count(*) OVER ())
            ::INTEGER AS band,
        COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
    FROM crime_incidents i
) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (band))))
GROUP BY band, column_name
