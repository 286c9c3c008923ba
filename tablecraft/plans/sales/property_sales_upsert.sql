-- uses: original_sales
SELECT unique_id, parcel_id, sale_price, sale_date, legal_reference,
    filled_address AS property_address,
    original_sales.property_address IS NULL AND filled_address IS NOT NULL AS was_filled
FROM original_sales
