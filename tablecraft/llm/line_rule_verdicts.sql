WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS parts
    FROM documents
), windows AS (
    SELECT row_no, first,
           list(word) OVER (PARTITION BY row_no ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest(range(first, first + 5)) AS place
          FROM (SELECT * FROM windows WHERE len(five) = 5
                QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1))
    GROUP BY row_no
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[ \t\x0B\f\r]+', ' ', 'g'),
                                  '[0-9]+', '0', 'g'), ' ') AS normalised
    FROM (SELECT row_no, source, hash(doc_id, body) AS document, unnest(parts) AS line,
                 generate_subscripts(parts, 1) AS number
          FROM texts)
), judged AS (
    SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normalised) AS spread
    FROM lines
), cleaned AS (
    SELECT row_no, count(*) FILTER (removed)::INTEGER AS n_removed_lines,
           count(*) FILTER (normalised <> '')
               - count(DISTINCT line) FILTER (normalised <> '') AS n_dup_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
               AS clean_text
    FROM (SELECT *, normalised <> '' AND spread > 2 AS removed FROM judged)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, clean_text,
           100 * length(clean_text) < 30 * length(body) AS depleted
    FROM texts JOIN cleaned USING (row_no) LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted,
       sha256(clean_text) AS clean_sha256
FROM measured
