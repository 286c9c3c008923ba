SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA') THEN COLUMNS(*) END FROM crime_incidents
