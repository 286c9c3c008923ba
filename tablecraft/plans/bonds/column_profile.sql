WITH quotes AS (
    SELECT * EXCLUDE (quote_id, coupon, pay_frequency, prc, base_level),
        CASE
            WHEN isfinite(COLUMNS('coupon|pay_frequency|prc|base_level')::DOUBLE)
            THEN COLUMNS('coupon|pay_frequency|prc|base_level')::DOUBLE
        END
    FROM bond_quotes
),
numbers AS (
    SELECT column_name, 'number' AS column_kind, count(x) AS present,
        count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, stddev_samp(x) AS std_value
    FROM quotes
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (coupon, pay_frequency, prc, base_level))
    GROUP BY column_name
),
texts AS (
    SELECT column_name, 'text' AS column_kind, sum(n)::BIGINT AS present,
        count(x) AS distinct_count, first(x ORDER BY n DESC, x) AS top_value,
        nullif(max(n), 0) AS top_count
    FROM (
        SELECT column_name, x, count(x) AS n
        FROM quotes UNPIVOT INCLUDE NULLS (
            x FOR column_name IN (COLUMNS(* EXCLUDE (coupon, pay_frequency, prc, base_level)))
        )
        GROUP BY column_name, x
    )
    GROUP BY column_name
)
SELECT column_name, column_kind, row_count,
    row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes)) AS repeated_rows,
    row_count - present AS missing_count, 100 * (row_count - present) / row_count AS missing_pct,
    distinct_count, min_value, max_value, mean_value, std_value, top_value, top_count
FROM (
    SELECT *, (SELECT count(*) FROM quotes) AS row_count
    FROM (SELECT * FROM numbers UNION ALL BY NAME SELECT * FROM texts)
)
