SELECT quote_id, source_file AS dataset,
    nullif(nullif(
        COLUMNS(* EXCLUDE (quote_id, source_file, coupon, pay_frequency, prc, base_level)), ''
    ), 'NA'),
    coupon, pay_frequency, prc, CASE WHEN source_file = 'train' THEN base_level END AS y
FROM bond_quotes
WHERE source_file IN ('train', 'test')
