WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place
    FROM filled
), stepped AS (
    SELECT *, lag(role, 1, '^') OVER (PARTITION BY conv_id ORDER BY place) || '>' || role IN (
        '^>system', '^>user', 'system>user', 'user>assistant', 'assistant>user', 'assistant>tool',
        'tool>tool', 'tool>assistant') AS allowed
    FROM numbered
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       bool_and(allowed) AS valid,
       bool_and(allowed) AND max_by(role, place) = 'assistant' AS complete,
       min(place) FILTER (NOT allowed) AS first_bad_position
FROM stepped GROUP BY conv_id
