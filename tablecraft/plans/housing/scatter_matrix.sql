-- uses: block_values
WITH binned AS (
    SELECT block_id, column_name,
        if(high = low, 0, least(floor(20 * (x - low) / (high - low)), 19))::INTEGER AS bin
    FROM block_values
    WHERE column_name
        IN ('housing_median_age', 'median_house_value', 'median_income', 'total_rooms')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS row_count
FROM binned a
JOIN binned b ON a.block_id = b.block_id AND a.column_name < b.column_name
GROUP BY ALL
