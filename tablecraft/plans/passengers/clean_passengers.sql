WITH unpacked AS (
    SELECT *, string_split(cabin, '/') AS berth,
        TRY_CAST(regexp_extract(passenger_id, '^(\d+)(_|$)', 1) AS BIGINT) AS group_no,
        TRY_CAST(regexp_extract(passenger_id, '^[^_]*_(\d+)$', 1) AS BIGINT) AS group_position,
        [room_service, food_court, shopping_mall, spa, vr_deck] AS amounts
    FROM passengers
),
filled AS (
    SELECT passenger_id, source_file, group_no, group_position,
        coalesce(
            u.home_planet,
            arg_max(u.home_planet, passenger_id) FILTER (u.home_planet IS NOT NULL)
                OVER (PARTITION BY source_file, group_no),
            'Unknown'
        ) AS home_planet,
        coalesce(u.cryo_sleep, CASE WHEN amounts IS DISTINCT FROM [0, 0, 0, 0, 0] THEN false END)
            AS cryo_sleep,
        berth[1] AS deck, TRY_CAST(regexp_extract(berth[2], '^\d+$') AS BIGINT) AS cabin_number,
        berth[3] AS cabin_side,
        destination, age, vip, room_service, food_court, shopping_mall, spa, vr_deck,
        room_service + food_court + shopping_mall + spa + vr_deck AS total_spending, transported
    FROM unpacked u
)
SELECT *
FROM filled
WHERE COLUMNS(* EXCLUDE (transported)) IS NOT NULL
    AND NOT isnan(age) AND NOT isnan(total_spending)
    AND (transported IS NOT NULL OR source_file <> 'train')
