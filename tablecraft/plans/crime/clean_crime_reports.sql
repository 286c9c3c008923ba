SELECT file_number, crime, reporting_area, neighborhood,
    coalesce(array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(place[1], '\pL+|\PL+')], ''
    ), '') AS street,
    place[2] AS city, place[3] AS state_code,
    reported_at::DATE AS report_day,
    year(reported_at)::INTEGER AS report_year, month(reported_at)::INTEGER AS report_month,
    dayname(reported_at) AS weekday_name,
    hour(reported_at)::INTEGER AS report_hour, minute(reported_at)::INTEGER AS report_minute
FROM (
    SELECT *, string_split(location_text, ',') AS place,
        try_strptime(date_of_report, ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M']) AS reported_at
    FROM crime_reports
    WHERE regexp_full_match(date_of_report, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d [AP]M)?')
)
WHERE len(place) >= 3 AND reported_at IS NOT NULL AND crime <> 'Admin Error'
    AND NOT isnan(reporting_area) AND neighborhood IS NOT NULL
