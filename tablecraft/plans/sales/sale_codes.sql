SELECT unique_id, name,
    CASE
        WHEN value IS NULL THEN -1
        ELSE dense_rank() OVER (PARTITION BY name ORDER BY value NULLS LAST) - 1
    END AS code
FROM property_sales UNPIVOT INCLUDE NULLS (
    value FOR name IN (
        parcel_id, land_use, property_address, legal_reference, sold_as_vacant,
        owner_name, owner_address, tax_district
    )
)
