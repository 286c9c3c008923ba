SELECT a.unique_id, b.unique_id AS sibling_id, a.parcel_id, b.property_address AS sibling_address
FROM property_sales a
JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
