SELECT incident_number, file_year, offense_code, offense_group,
    coalesce(district, 'Z1') AS district,
    CASE
        WHEN reporting_area = ' ' THEN -999
        WHEN regexp_full_match(reporting_area, '\d{1,9}') THEN reporting_area::INTEGER
    END AS reporting_area,
    CASE
        WHEN shooting IN ('Yes', 'Y', '1') THEN 1
        WHEN shooting IN ('No', '0') OR shooting IS NULL THEN 0
    END AS shooting,
    occurred_at,
    coalesce(ucr_part, 'Missing') AS ucr_part,
    coalesce(array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(coalesce(street, 'Missing'), '\pL+|\PL+')
    ], ''), '') AS street,
    CASE WHEN lat IS NULL OR isnan(lat) OR lat = -1 THEN 0 ELSE lat END AS lat,
    CASE WHEN lng IS NULL OR isnan(lng) OR lng = -1 THEN 0 ELSE lng END AS lng
FROM crime_incidents
