-- uses: original_sales
SELECT unique_id, parcel_id, land_use, sale_date::DATE AS sale_day, sale_price, legal_reference,
    CASE
        WHEN sold_as_vacant IN ('Y', 'y') THEN 'Yes'
        WHEN sold_as_vacant IN ('N', 'n') THEN 'No'
        ELSE sold_as_vacant
    END AS sold_as_vacant,
    owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms,
    trim(string_split(filled_address, ',')[1], ' ') AS property_street,
    trim(substr(filled_address, nullif(strpos(filled_address, ','), 0) + 1), ' ') AS property_city,
    trim(string_split(owner_address, ',')[-3], ' ') AS owner_street,
    trim(string_split(owner_address, ',')[-2], ' ') AS owner_city,
    trim(string_split(owner_address, ',')[-1], ' ') AS owner_state
FROM original_sales
