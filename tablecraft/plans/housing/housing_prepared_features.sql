-- uses: finite_blocks
WITH filled AS (
    SELECT block_id, ocean_proximity, median_house_value IS NOT NULL AS is_training,
        coalesce(
            COLUMNS(* EXCLUDE (block_id, ocean_proximity, median_house_value)),
            median(COLUMNS(* EXCLUDE (block_id, ocean_proximity, median_house_value)))
                FILTER (median_house_value IS NOT NULL) OVER ()
        )
    FROM finite_blocks
),
derived AS (
    SELECT *,
        total_rooms / nullif(households, 0) AS rooms_per_household,
        population / nullif(households, 0) AS population_per_household,
        total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room
    FROM filled
),
scaled AS (
    SELECT block_id, ocean_proximity, name,
        coalesce(
            (x - avg(x) FILTER (is_training) OVER measure)
                / nullif(stddev_pop(x) FILTER (is_training) OVER measure, 0),
            0
        ) AS z
    FROM derived UNPIVOT INCLUDE NULLS (
        x FOR name IN (COLUMNS(* EXCLUDE (block_id, ocean_proximity, is_training)))
    )
    WINDOW measure AS (PARTITION BY name)
),
slots AS (
    SELECT ocean_proximity, (row_number() OVER (ORDER BY ocean_proximity) - 1)::INTEGER AS slot
    FROM filled
    WHERE is_training AND ocean_proximity IS NOT NULL
    GROUP BY ocean_proximity
)
SELECT block_id, COLUMNS(* EXCLUDE (block_id, ocean_proximity, slot)) AS "z_\0",
    slot AS proximity_slot
FROM (
    SELECT * FROM scaled PIVOT (
        max(z) FOR name IN (
            'longitude', 'latitude', 'housing_median_age', 'total_rooms', 'total_bedrooms',
            'population', 'households', 'median_income',
            'rooms_per_household', 'population_per_household', 'bedrooms_per_room'
        )
    )
)
LEFT JOIN slots USING (ocean_proximity)
