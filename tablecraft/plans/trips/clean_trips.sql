SELECT ride_id, rideable_type, started_at, ended_at,
    date_diff('microsecond', started_at, ended_at) / 1e6 AS ride_length_secs,
    (dayofweek(started_at) + 1)::INTEGER AS day_of_week,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual
FROM bike_trips
WHERE COLUMNS(*) IS NOT NULL
    AND NOT (isnan(start_lat) OR isnan(start_lng) OR isnan(end_lat) OR isnan(end_lng))
    AND ended_at > started_at
