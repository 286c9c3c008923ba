-- uses: clean_car_listings
SELECT feature, count(*) FILTER (isfinite(x)) AS pair_count,
    nullif(corr(x, price) FILTER (isfinite(x)), 'NaN'::DOUBLE) AS correlation,
    CASE
        WHEN correlation IS NOT NULL
        THEN rank() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST)::INTEGER
    END AS correlation_rank
FROM (SELECT price, COLUMNS('model_year|mileage|consumer_')::DOUBLE FROM clean_car_listings)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (price))))
GROUP BY feature
