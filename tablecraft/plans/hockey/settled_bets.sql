-- Reads the rows of backtest_matchup_predictions as the view backtested_games.
WITH stakes AS (
    SELECT season, is_model, backs_home = (home_win = 1) AS won,
        if(backs_home, home_team_odds, away_team_odds)::DOUBLE AS line, abs(line) >= 100 AS placed,
        CASE WHEN NOT won THEN -1 WHEN line > 0 THEN line / 100 ELSE 100 / abs(line) END AS gain
    FROM (SELECT *, unnest([true, false]) AS is_model, unnest([predicted = 1, true]) AS backs_home
        FROM backtested_games)
)
SELECT season, count(*) FILTER (is_model) AS games,
    count(*) FILTER (is_model AND placed) AS bets,
    count(*) FILTER (is_model AND placed AND won) AS bets_won,
    coalesce(sum(gain) FILTER (is_model AND placed), 0) AS profit,
    profit / nullif(bets, 0) AS return_per_bet,
    count(*) FILTER (NOT is_model AND placed) AS home_bets,
    count(*) FILTER (NOT is_model AND placed AND won) AS home_bets_won,
    coalesce(sum(gain) FILTER (NOT is_model AND placed), 0) AS home_profit
FROM stakes
GROUP BY season
