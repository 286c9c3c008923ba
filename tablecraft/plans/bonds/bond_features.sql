-- uses: usable_quotes
WITH dated AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%_date'),
        CASE
            WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(COLUMNS('_date$'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
        END
    FROM usable_quotes
)
SELECT quote_id, source_file, risk_sec_code,
    close_date, mturty_date, next_inc_date, dated_date, prev_inc_date, last_inc_date,
    CASE is_callable WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS is_callable,
    CASE is_putable WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS is_putable,
    issuer, sector, rating, coupon, pay_frequency, prc,
    (mturty_date - close_date)::INTEGER AS days_to_maturity,
    (next_inc_date - close_date)::INTEGER AS days_to_next_income,
    month(mturty_date)::INTEGER AS mturty_month, year(mturty_date)::INTEGER AS mturty_year,
    mturty_month || '_' || mturty_year AS mturty_month_year,
    prc - 100 AS distance_from_par, base_level AS y
FROM dated
WHERE mturty_date IS NOT NULL
