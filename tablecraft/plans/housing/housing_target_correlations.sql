-- uses: finite_blocks
SELECT feature, count(x + median_house_value) AS pair_count,
    nullif(corr(x, median_house_value), 'NaN'::DOUBLE) AS correlation,
    CASE
        WHEN correlation IS NOT NULL
        THEN rank() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST)::INTEGER
    END AS correlation_rank
FROM (
    SELECT * EXCLUDE (block_id, ocean_proximity),
        total_rooms / nullif(households, 0) AS rooms_per_household,
        population / nullif(households, 0) AS population_per_household,
        total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room
    FROM finite_blocks
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (median_house_value))))
GROUP BY feature
