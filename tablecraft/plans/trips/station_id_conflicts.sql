SELECT station_name, count(*) AS source_ids, sum(rides)::BIGINT AS ride_count
FROM (
    SELECT start_station_name AS station_name, count(*) AS rides
    FROM bike_trips
    WHERE start_station_name IS NOT NULL
    GROUP BY start_station_name, start_station_id
)
GROUP BY station_name
HAVING source_ids > 1
