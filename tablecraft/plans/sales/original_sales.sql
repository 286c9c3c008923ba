SELECT *,
    coalesce(
        property_address,
        CASE WHEN parcel_id IS NOT NULL THEN min(property_address) OVER (PARTITION BY parcel_id) END
    ) AS filled_address
FROM property_sales
QUALIFY row_number() OVER (
    PARTITION BY parcel_id, sale_price, sale_date, legal_reference ORDER BY unique_id
) = 1
