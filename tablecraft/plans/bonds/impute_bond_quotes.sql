SELECT quote_id,
    coalesce(COLUMNS('issuer|sector|rating'), 'None'), coalesce(COLUMNS('^is_'), 'None'),
    coalesce(
        COLUMNS('coupon|pay_frequency|prc'), median(COLUMNS('coupon|pay_frequency|prc')) OVER ()
    ),
    base_level
FROM (
    SELECT * REPLACE (if(isnan(coupon), NULL, coupon) AS coupon, if(isnan(prc), NULL, prc) AS prc)
    FROM bond_quotes
)
