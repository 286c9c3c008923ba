-- uses: clean_trips, station_master
SELECT ride_id, rideable_type, started_at, ended_at, ride_length_secs, day_of_week,
    start_station_name, end_station_name, member_casual,
    s.station_id AS start_station_id_new, e.station_id AS end_station_id_new,
    ride_length_secs / 60 AS ride_length_mins
FROM clean_trips
JOIN station_master s ON s.station_name = start_station_name
JOIN station_master e ON e.station_name = end_station_name
