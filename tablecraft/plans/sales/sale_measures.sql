SELECT unique_id, name, CASE WHEN isfinite(value) THEN value END AS value
FROM (
    SELECT unique_id, sale_price, acreage, land_value, building_value, total_value,
        year_built::DOUBLE AS year_built, bedrooms::DOUBLE AS bedrooms
    FROM property_sales
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (unique_id))))
