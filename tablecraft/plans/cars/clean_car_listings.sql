WITH coded AS (
    SELECT *, regexp_replace(price, '[^0-9]', '', 'g') AS digits,
        regexp_replace(
            CASE drivetrain
                WHEN 'All-wheel Drive' THEN 'AWD'
                WHEN 'Front-wheel Drive' THEN 'FWD'
                WHEN 'Front Wheel Drive' THEN 'FWD'
                WHEN 'Four-wheel Drive' THEN '4WD'
                WHEN 'Rear-wheel Drive' THEN 'RWD'
                ELSE drivetrain
            END, '[^A-Za-z0-9]', '?', 'g'
        ) AS drivetrain_code
    FROM car_listings
)
SELECT listing_id, model_year, make, model_name,
    CASE WHEN used_new LIKE '%Certified%' THEN 'Certified' ELSE used_new END AS used_new,
    digits::BIGINT AS price, mileage, consumer_rating, consumer_reviews, seller_type, deal_type,
    exterior_color, interior_color, drivetrain_code AS drivetrain,
    CASE
        WHEN fuel_type LIKE '%Gasoline%' THEN 'Gasoline'
        WHEN fuel_type IS NOT NULL THEN 'Not Gasoline'
    END AS fuel_type,
    CASE
        WHEN transmission LIKE '%utomatic%' THEN 'Automatic'
        WHEN transmission LIKE '%anual%' THEN 'Manual'
        WHEN transmission IS NOT NULL THEN 'Other'
    END AS transmission
FROM coded
WHERE length(digits) BETWEEN 1 AND 18 AND drivetrain_code IS DISTINCT FROM '?'
