SELECT start_station_name, count(*) AS row_count,
    nullif(count(start_station_name), 0) / (SELECT count(start_station_name) FROM bike_trips)
        AS row_share
FROM bike_trips
GROUP BY start_station_name
