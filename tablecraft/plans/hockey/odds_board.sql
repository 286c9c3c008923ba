-- uses: quoted_prices
SELECT fetched_at::DATE AS fetch_day, team_name,
    strftime(fetch_day + 1, '%Y-%m-%dT06:00:00Z') AS cutoff, price
FROM quoted_prices
WHERE team_name IS NOT NULL AND commence_time <= cutoff
    AND regexp_full_match(commence_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
QUALIFY row_number() OVER (
    PARTITION BY fetch_day, team_name
    ORDER BY fetched_at DESC, response_id DESC, game_position DESC, outcome_position DESC
) = 1
