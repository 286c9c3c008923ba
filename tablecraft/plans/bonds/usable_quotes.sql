SELECT *, source_file = 'train' AS is_training, (quote_id % 5 + 5) % 5 AS fold
FROM bond_quotes
WHERE source_file = 'test' OR (source_file = 'train' AND base_level <> 0 AND NOT isnan(base_level))
