-- uses: team_timeline
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT team, game_date, statistic, x,
        row_number() OVER series AS step, avg(x) OVER (series ROWS 6 PRECEDING) AS rolling_mean
    FROM (
        SELECT team, game_date, COLUMNS('_(for|against|percentage|from_game)$')::DOUBLE
        FROM team_timeline
    ) UNPIVOT INCLUDE NULLS (x FOR statistic IN (COLUMNS(* EXCLUDE (team, game_date))))
    WINDOW series AS (PARTITION BY team, statistic ORDER BY game_date)
),
smoothed AS (
    SELECT team, statistic, step, x AS ewma, 0.75::DOUBLE AS decay FROM cells WHERE step = 1
    UNION ALL
    SELECT c.team, c.statistic, c.step,
        coalesce((decay * ewma + 0.25 * x) / (decay + 0.25), x, ewma),
        if(x IS NULL, decay * 0.75, 0.75)
    FROM smoothed s
    JOIN cells c ON c.team = s.team AND c.statistic = s.statistic AND c.step = s.step + 1
),
shifted AS (
    SELECT *, lag(ewma) OVER series AS last_ewma, lag(rolling_mean) OVER series AS last_mean
    FROM cells
    JOIN smoothed USING (team, statistic, step)
    WINDOW series AS (PARTITION BY team, statistic ORDER BY step)
)
SELECT team, game_date, statistic,
    ewma, first_value(last_ewma IGNORE NULLS) OVER ahead AS ewma_before,
    rolling_mean, first_value(last_mean IGNORE NULLS) OVER ahead AS rolling_mean_before
FROM shifted
WINDOW ahead AS (
    PARTITION BY team, statistic ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
