WITH colors AS (
    SELECT exterior_color AS color, row_number() OVER (ORDER BY exterior_color) AS axis
    FROM car_listings
    WHERE exterior_color IS NOT NULL
    GROUP BY exterior_color
)
SELECT row_number() OVER (ORDER BY x.color, y.color) AS pair_id,
    x.color AS x_label, y.color AS y_label, x.axis AS x_axis, y.axis AS y_axis,
    x.color || '/' || y.color AS combo_1, y.color || '/' || x.color AS combo_2
FROM colors x
JOIN colors y ON x.color <= y.color
