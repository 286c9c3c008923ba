-- uses: block_values
SELECT column_name, bin_no::INTEGER AS bin_no,
    low + bin_no * (high - low) / 50 AS lower_edge,
    low + (bin_no + 1) * (high - low) / 50 AS upper_edge,
    count(*) FILTER (bin_no = if(high = low, 0, least(floor(50 * (x - low) / (high - low)), 49)))
        AS row_count
FROM (SELECT *, unnest(range(50)) AS bin_no FROM block_values)
GROUP BY column_name, low, high, bin_no
