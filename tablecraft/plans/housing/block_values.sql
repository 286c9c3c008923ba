-- uses: finite_blocks
SELECT block_id, column_name, x,
    min(x) OVER (PARTITION BY column_name) AS low, max(x) OVER (PARTITION BY column_name) AS high
FROM finite_blocks UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (block_id, ocean_proximity))))
