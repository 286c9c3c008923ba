-- uses: quoted_prices
SELECT team_name, price, fetched_at, response_id
FROM quoted_prices
WHERE team_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team_name
    ORDER BY fetched_at DESC, response_id DESC, game_position DESC, outcome_position DESC
) = 1
