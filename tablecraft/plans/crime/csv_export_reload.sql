SELECT file_number, date_of_report, crime_date_time, crime, reporting_area, neighborhood,
    location_text
FROM (
    SELECT reporting_area, nullif(nullif(COLUMNS(* EXCLUDE (reporting_area)), ''), 'NA')
    FROM crime_reports
)
