-- uses: quoted_prices
SELECT * EXCLUDE (fetched_at) REPLACE (coalesce(team_name, 'N/A') AS team_name) FROM quoted_prices
