-- uses: clean_trips
SELECT strftime(started_at, '%Y-%m') AS start_month, count(*) AS trip_count,
    sum(ride_length_secs) AS total_ride_secs,
    count(DISTINCT start_station_name) FILTER (start_station_name NOT IN ('', 'NA'))
        AS station_count
FROM clean_trips
GROUP BY start_month
