from tablecraft.plans.hockey.betting import settle_bets
from tests.support import assert_matches_sql, assert_rows

GAMES_SCHEMA = (
    "season int, predicted int, home_win int, home_team_odds int, away_team_odds int"
)


def test_bets_are_settled_at_odds_of_selected_team(table, tmp_path):
    games_df = table(
        [
            (2020, 1, 1, 150, None),
            (2020, 0, 0, 100, -200),
            (2020, 0, 1, -100, 120),
            (2020, 1, 1, 99, -110),
            (2020, 0, 1, -(2**31), 0),
            (2021, 1, 0, None, 130),
        ],
        GAMES_SCHEMA,
    )
    seasons_df = settle_bets(games_df)
    home_profit = 1.5 - 1 + 1 + 100 / 2**31
    season_without_bets = (2021, 1, 0, 0, 0.0, None, 0, 0, 0.0)
    assert_rows(
        seasons_df,
        [(2020, 5, 3, 2, 1.0, 1 / 3, 4, 3, home_profit), season_without_bets],
    )
    games_df.write.parquet(f"{tmp_path}/backtested_games.parquet")
    assert_matches_sql(seasons_df, "settled_bets", tmp_path)
