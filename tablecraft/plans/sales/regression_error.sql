SELECT grouping(land_use) = 1 AS is_total, land_use, count(*) AS row_count,
    avg((sale_price - total_value) ** 2) AS mse, sqrt(mse) AS rmse
FROM property_sales
WHERE isfinite(sale_price) AND isfinite(total_value)
GROUP BY ROLLUP (land_use)
