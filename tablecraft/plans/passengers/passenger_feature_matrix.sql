-- uses: clean_passengers
WITH measures AS (
    SELECT passenger_id, source_file = 'train' AS is_training, unnest(range(10)) AS feature_index,
        unnest([
            'age', 'room_service', 'food_court', 'shopping_mall', 'spa', 'vr_deck',
            'total_spending', 'group_position', 'group_no', 'cabin_number'
        ]) AS feature,
        unnest([
            age, room_service, food_court, shopping_mall, spa, vr_deck,
            total_spending, group_position, group_no, cabin_number
        ]) AS x
    FROM clean_passengers
),
classes AS (
    SELECT passenger_id, source_file, unnest(range(6)) AS place,
        unnest([
            'cryo_sleep_' || cryo_sleep, 'destination_' || destination, 'vip_' || vip,
            'deck_' || deck, 'cabin_side_' || cabin_side, 'home_planet_' || home_planet
        ]) AS feature
    FROM clean_passengers
),
indicators AS (
    SELECT place, feature, 9 + row_number() OVER (ORDER BY place, feature) AS feature_index
    FROM classes
    WHERE source_file = 'train'
    GROUP BY place, feature
)
SELECT passenger_id, feature_index::INTEGER AS feature_index, feature,
    coalesce(
        (x - avg(x) FILTER (is_training) OVER measure)
            / nullif(stddev_pop(x) FILTER (is_training) OVER measure, 0),
        0
    ) AS feature_value
FROM measures
WINDOW measure AS (PARTITION BY feature)
UNION ALL
SELECT passenger_id, feature_index::INTEGER, feature, 1
FROM classes
JOIN indicators USING (place, feature)
