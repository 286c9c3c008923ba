-- uses: clean_trips
SELECT member_casual, rideable_type, start_month, day_of_week, count(*) AS ride_count,
    avg(minutes) AS mean_ride_mins, median(minutes) AS median_ride_mins,
    max(minutes) AS max_ride_mins
FROM (SELECT *, strftime(started_at, '%Y-%m') AS start_month, ride_length_secs / 60 AS minutes
    FROM clean_trips)
GROUP BY CUBE (member_casual, rideable_type, start_month, day_of_week)
HAVING count(*) > 0
