SELECT passenger_id, transported,
    (
        3 * (row_number() OVER (PARTITION BY transported ORDER BY passenger_id) - 1)
            // count(*) OVER (PARTITION BY transported)
    )::INTEGER AS fold
FROM passengers
WHERE source_file = 'train' AND transported IS NOT NULL
