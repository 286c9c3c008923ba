SELECT unique_id, parcel_id, property_address, sale_date, legal_reference, owner_name, total_value
FROM property_sales
WHERE sale_price IS NULL OR isnan(sale_price)
