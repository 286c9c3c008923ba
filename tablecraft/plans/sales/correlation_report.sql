-- uses: sale_measures, sale_codes
WITH cells AS (SELECT * FROM sale_measures UNION ALL SELECT * FROM sale_codes)
SELECT a.name AS column_a, b.name AS column_b,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a
JOIN cells b USING (unique_id)
GROUP BY a.name, b.name
HAVING correlation > 0.5
