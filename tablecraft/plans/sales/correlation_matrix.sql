-- uses: sale_measures
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM sale_measures a
JOIN sale_measures b USING (unique_id)
GROUP BY a.name, b.name
