-- uses: clean_trips
SELECT ride_id, rideable_type, started_at, ended_at, ride_length_secs, day_of_week,
    strftime(started_at, '%Y-%m') AS start_month,
    start_station_name, end_station_name, member_casual
FROM clean_trips
