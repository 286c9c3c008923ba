-- uses: clean_trips
SELECT station_name, row_number() OVER (ORDER BY station_name) AS station_id,
    CASE WHEN count(*) = 2 THEN 'both' ELSE min(role) END AS used_as
FROM (
    SELECT start_station_name AS station_name, 'start_only' AS role FROM clean_trips
    UNION
    SELECT end_station_name, 'end_only' FROM clean_trips
)
GROUP BY station_name
