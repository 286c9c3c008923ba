SELECT own.unique_id, own.parcel_id, min(donor.property_address) AS chosen_address,
    count(donor.property_address) AS donor_sales,
    count(DISTINCT donor.property_address) AS known_addresses
FROM property_sales own
LEFT JOIN property_sales donor USING (parcel_id)
WHERE own.property_address IS NULL
GROUP BY own.unique_id, own.parcel_id
