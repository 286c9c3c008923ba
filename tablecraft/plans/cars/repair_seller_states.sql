SELECT listing_id,
    CASE seller_state WHEN 'Michigan' THEN 'MI' ELSE seller_state END AS seller_state,
    CASE WHEN regexp_matches(zipcode, '[^0-9]') THEN 'Missing' ELSE zipcode END AS zipcode
FROM car_listings l
WHERE l.seller_state IS NULL
    OR l.seller_state NOT IN ('Bldg', 'US-169', 'SE', 'Glens', 'US-12', 'Suite', 'AZ-101')
