SELECT quote_id, dense_rank() OVER (ORDER BY COLUMNS('_code$')) - 1
FROM (
    SELECT quote_id,
        min(quote_id) OVER (PARTITION BY risk_sec_code) AS security_code,
        min(quote_id) OVER (PARTITION BY issuer) AS issuer_code,
        min(quote_id) OVER (PARTITION BY sector) AS sector_code,
        min(quote_id) OVER (PARTITION BY rating) AS rating_code
    FROM bond_quotes
)
