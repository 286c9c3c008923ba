"""Walk-forward backtest of the game classifier, starting from the second season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col

from tablecraft.concurrency import map_concurrently
from tablecraft.features.preprocessing import Preprocessor
from tablecraft.features.splits import (
    DEFAULT_HOLDOUT_FRACTION,
    TRAIN,
    VALIDATION,
    random_split,
    filter_split,
)
from tablecraft.jobs import job
from tablecraft.models.boosting import Examples, fit_boosted_classifier
from tablecraft.operators.stacking import union_all
from tablecraft.plans.hockey.classifier import (
    FIXED_SETTINGS,
    SEED,
    with_names_and_odds,
    with_prediction,
)
from tablecraft.plans.hockey.matchups import (
    MATCHUP_FEATURES,
    pair_matchups,
    training_inputs,
    training_sides,
)
from tablecraft.plans.hockey.screening import ID, LABEL
from tablecraft.reporting import log_summary
from tablecraft.scratch import materialize
from tablecraft.sources.tables import read_table

_GAME_COLUMNS = [ID, "season", "game_date", "team_home", "team_away", LABEL]


def score_walk_forward(games: DataFrame, seed: int) -> DataFrame:
    """Score each season after the first with a model trained only on earlier seasons."""
    game_counts = dict(games.groupBy("season").count().collect())

    def score_season(season: int) -> DataFrame:
        can_hold_out = (
            sum(
                count
                for other_season, count in game_counts.items()
                if other_season < season
            )
            > 1
        )
        holdout_fractions = (
            {VALIDATION: DEFAULT_HOLDOUT_FRACTION} if can_hold_out else {}
        )
        prior_games = random_split(
            games.filter(col("season") < season), ID, holdout_fractions, seed
        )
        preprocessor = Preprocessor(MATCHUP_FEATURES, impute=False).fit(
            filter_split(prior_games, TRAIN)
        )
        prepared = preprocessor.transform(prior_games)
        examples = Examples.of(
            filter_split(prepared, TRAIN), filter_split(prepared, VALIDATION), ID, LABEL
        )
        model = fit_boosted_classifier(examples, FIXED_SETTINGS, seed)
        test_games = preprocessor.transform(games.filter(col("season") == season))
        scored = with_prediction(test_games, model)
        return materialize(scored.select(*_GAME_COLUMNS, "probability", "predicted"))

    empty_df = games.limit(0).selectExpr(
        *_GAME_COLUMNS, "0D AS probability", "0 AS predicted"
    )
    return union_all(
        [
            empty_df,
            *map_concurrently(
                games.sparkSession, score_season, sorted(game_counts)[1:]
            ),
        ]
    )


@job
def backtest_matchup_predictions(
    spark: SparkSession, input_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return walk-forward predictions for past games, with actual results and game-day odds."""
    team_games, results, goalies = training_inputs(spark, input_dir)
    games = pair_matchups(
        training_sides(team_games, results, goalies), "season", "game_date"
    )
    scored = score_walk_forward(materialize(games.filter(col(LABEL).isNotNull())), seed)
    accuracy = scored.rollup("season").agg(
        F.count("*").alias("games"),
        avg((col("predicted") == col(LABEL)).cast("int")).alias("accuracy"),
        avg(LABEL).alias("home_win_share"),
    )
    log_summary(
        "Accuracy per season and overall", accuracy.orderBy(asc_nulls_last("season"))
    )
    responses = read_table(spark, input_dir, "feed_responses")
    return with_names_and_odds(scored, team_games, responses).select(
        *_GAME_COLUMNS,
        "home_team_odds",
        "away_team_odds",
        col("probability").alias("home_win_probability"),
        "predicted",
    )
