SELECT block_id, ocean_proximity,
    CASE
        WHEN isfinite(COLUMNS(* EXCLUDE (block_id, ocean_proximity)))
        THEN COLUMNS(* EXCLUDE (block_id, ocean_proximity))
    END
FROM housing_blocks
