-- uses: color_pair_dimension
SELECT listing_id, replace(replace(l.model_name, 'â„¢', '(TM)'), 'Â®', '(R)') AS model_name,
    regexp_matches(l.model_name, '(Mega|Primal) ') AS is_variant,
    exterior_color AS first_color,
    CASE
        WHEN interior_color IS NULL OR interior_color = exterior_color THEN 'None'
        ELSE interior_color
    END AS second_color,
    exterior_color || coalesce('/' || interior_color, '') AS color_combo,
    pair_id
FROM car_listings l
LEFT JOIN color_pair_dimension
    ON exterior_color IS NOT NULL
    AND x_label = least(exterior_color, interior_color)
    AND y_label = greatest(exterior_color, interior_color)
