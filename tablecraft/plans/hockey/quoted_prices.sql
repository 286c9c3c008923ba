-- uses: judged_responses
WITH games AS (
    SELECT response_id, fetched_at,
        generate_subscripts(entries, 1) - 1 AS game_position, unnest(entries) AS game
    FROM (SELECT *, json_extract(document, '$[*]') AS entries FROM judged_responses)
    WHERE feed = 'odds' AND verdict = 'parsed'
),
outcomes AS (
    SELECT *, generate_subscripts(entries, 1) - 1 AS outcome_position, unnest(entries) AS outcome
    FROM (
        SELECT *, json_extract(game, '$.bookmakers[0].markets[0].outcomes[*]') AS entries FROM games
    )
)
SELECT response_id, fetched_at,
    game_position::INTEGER AS game_position, outcome_position::INTEGER AS outcome_position,
    game ->> 'commence_time' AS commence_time, outcome ->> 'name' AS team_name,
    TRY_CAST(regexp_extract(json_extract(outcome, 'price'), '^-?\d+$') AS INTEGER) AS price
FROM outcomes
