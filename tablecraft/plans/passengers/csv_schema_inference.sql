SELECT column_name,
    list_position([
        'passenger_id', 'source_file', 'home_planet', 'cryo_sleep', 'cabin', 'destination', 'age',
        'vip', 'room_service', 'food_court', 'shopping_mall', 'spa', 'vr_deck', 'full_name',
        'transported'
    ], column_name) AS column_position,
    CASE
        WHEN bool_and(TRY_CAST(field AS DOUBLE) IS NOT NULL AND NOT contains(field, '_'))
            FILTER (field IS NOT NULL) THEN 'number'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'text'
    END AS inferred_kind,
    count(*) - count(field) AS missing_count
FROM (SELECT nullif(nullif(COLUMNS(*)::VARCHAR, ''), 'NA') FROM passengers)
UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
