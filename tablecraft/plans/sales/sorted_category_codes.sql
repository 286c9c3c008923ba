-- uses: sale_codes
SELECT unique_id,
    max(code) FILTER (name = 'parcel_id') AS parcel_code,
    max(code) FILTER (name = 'land_use') AS land_use_code,
    max(code) FILTER (name = 'owner_name') AS owner_code,
    max(code) FILTER (name = 'tax_district') AS district_code
FROM sale_codes
GROUP BY unique_id
