-- uses: finite_blocks, block_values
WITH binned AS (
    SELECT block_id, column_name,
        if(high = low, 0, least(floor(100 * (x - low) / (high - low)), 99))::INTEGER AS bin
    FROM block_values
)
SELECT x.bin AS x_bin, y.bin AS y_bin, count(*) AS block_count,
    sum(population) AS total_population, avg(median_house_value) AS mean_house_value
FROM finite_blocks
JOIN binned x USING (block_id)
JOIN binned y USING (block_id)
WHERE x.column_name = 'longitude' AND y.column_name = 'latitude'
GROUP BY x.bin, y.bin
