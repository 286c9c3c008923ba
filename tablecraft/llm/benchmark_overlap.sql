WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, size,
           array_to_string(words[first:first + size - 1], ' ') AS passage
    FROM (SELECT id, words, least(len(words), 10) AS size,
                 unnest(range(1, greatest(len(words) - 8, 2))) AS first
          FROM worded WHERE kind = 'item' AND len(words) > 0)
), stretches AS (
    SELECT id AS doc_id, first,
           list(word) OVER (PARTITION BY id ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM worded WHERE kind = 'document')
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS place
    FROM stretches JOIN item_windows
      ON ahead[1] = split_part(passage, ' ', 1) AND array_to_string(ahead[:size], ' ') = passage
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON totals.doc_id = id
WHERE kind = 'document'
