SELECT count(*) AS pair_count,
    nullif(regr_slope(sale_price, total_value), 'NaN'::DOUBLE) AS slope,
    regr_intercept(sale_price, total_value) AS intercept,
    nullif(corr(sale_price, total_value), 'NaN'::DOUBLE) ** 2 AS r_squared
FROM property_sales
WHERE isfinite(sale_price) AND isfinite(total_value)
