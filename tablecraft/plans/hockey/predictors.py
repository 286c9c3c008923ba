"""Evaluate shot attempt share and expected goal share as predictors of outscoring the opponent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.functions.conditions import all_of
from tablecraft.functions.numbers import finite
from tablecraft.jobs import job
from tablecraft.models.curves import (
    approximate_area_under_roc,
    area_under_roc,
    lowest_threshold_at_precision,
    match_operating_point,
    threshold_counts,
)
from tablecraft.models.metrics import (
    CONFUSION_COUNTS,
    apply_threshold,
    classification_metrics,
    confusion_counts,
)
from tablecraft.operators.filters import split_by_value
from tablecraft.operators.literals import small_table
from tablecraft.operators.stacking import explode_rows, melt
from tablecraft.scratch import checkpoint
from tablecraft.sources.tables import read_table

EXPECTED_GOAL_SHARE = "x_goals_percentage"
SHOT_ATTEMPT_SHARE = "corsi_percentage"
SCORE_COLUMNS = (EXPECTED_GOAL_SHARE, SHOT_ATTEMPT_SHARE)
LABEL = "outscored"

EVEN_SHARE = 0.5
TARGET_PRECISION = 0.9


def _load_examples(spark: SparkSession, input_dir: str, *score_cols: str) -> DataFrame:
    """Load and label the team rows that are not tied on goals and have finite ``score_cols``."""
    team_games = read_table(spark, input_dir, "team_games")
    goals_for = finite("goals_for")
    goals_against = finite("goals_against")
    untied_games = team_games.filter(
        (goals_for != goals_against)
        & all_of(finite(name).isNotNull() for name in score_cols)
    )
    return untied_games.withColumn(LABEL, goals_for > goals_against)


def _expected_goal_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    return threshold_counts(
        _load_examples(spark, input_dir), LABEL, EXPECTED_GOAL_SHARE
    )


def _thresholds_per_score(examples: DataFrame) -> DataFrame:
    unpivoted = melt(
        examples,
        {name: col(name) for name in SCORE_COLUMNS},
        [LABEL],
        name="score_name",
    )
    return threshold_counts(unpivoted, LABEL, "value", ["score_name"])


@job
def confusion_matrix(
    spark: SparkSession, input_dir: str, *, threshold: float = EVEN_SHARE
) -> DataFrame:
    """Compute the confusion matrix for predicting ``outscored`` from shot attempt share."""
    examples = _load_examples(spark, input_dir, SHOT_ATTEMPT_SHARE)
    return confusion_counts(
        examples, LABEL, apply_threshold(SHOT_ATTEMPT_SHARE, threshold)
    )


@job
def threshold_metrics(
    spark: SparkSession, input_dir: str, *, threshold: float = EVEN_SHARE
) -> DataFrame:
    """Evaluate shot attempt share per play situation, with strict and inclusive thresholds."""
    threshold_variants = (
        {
            "is_inclusive": inclusive,
            "predicted": apply_threshold(SHOT_ATTEMPT_SHARE, threshold, inclusive),
        }
        for inclusive in (False, True)
    )
    predictions = explode_rows(
        _load_examples(spark, input_dir, SHOT_ATTEMPT_SHARE),
        threshold_variants,
        ["situation", LABEL],
    )
    group_cols = ["situation", "is_inclusive"]
    return classification_metrics(predictions, LABEL, "predicted", group_cols).drop(
        *CONFUSION_COUNTS
    )


@job
def pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct expected goal share."""
    counts = _expected_goal_thresholds(spark, input_dir)
    return counts.select("threshold", "precision_score", "recall_score")


@job
def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the false and true positive rates at every distinct expected goal share."""
    counts = _expected_goal_thresholds(spark, input_dir)
    return counts.select("threshold", "false_positive_rate", "true_positive_rate")


@job
def threshold_for_precision(
    spark: SparkSession, input_dir: str, *, precision: float = TARGET_PRECISION
) -> DataFrame:
    """Find the lowest expected goal share threshold that reaches ``precision``, and its recall."""
    operating_point = lowest_threshold_at_precision(
        _expected_goal_thresholds(spark, input_dir), precision
    )
    predicted_count = (col("tp") + col("fp")).alias("predicted_count")
    return operating_point.select(
        "threshold", predicted_count, "precision_score", "recall_score"
    )


@job
def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of expected goal share and shot attempt share."""
    auc_by_score = area_under_roc(
        _thresholds_per_score(_load_examples(spark, input_dir)), ["score_name"]
    )
    score_names = small_table(
        spark, [[name] for name in SCORE_COLUMNS], "score_name string"
    )
    return score_names.join(auc_by_score, "score_name", "left").fillna(
        0, ["positives", "negatives"]
    )


@job
def compare_operating_points(
    spark: SparkSession, input_dir: str, *, precision: float = TARGET_PRECISION
) -> DataFrame:
    """Compare the recall of both predictors at a matched false positive rate.

    The rate is taken from the point where expected goal share reaches ``precision``.
    """
    counts = checkpoint(
        _thresholds_per_score(_load_examples(spark, input_dir, *SCORE_COLUMNS))
    )
    curves = split_by_value(counts, "score_name", SCORE_COLUMNS)
    return match_operating_point(
        curves[EXPECTED_GOAL_SHARE], curves[SHOT_ATTEMPT_SHARE], precision
    )


@job
def approx_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the ROC AUC of expected goal share per season, in one pass without a sort."""
    examples = _load_examples(spark, input_dir)
    return approximate_area_under_roc(examples, LABEL, EXPECTED_GOAL_SHARE, ["season"])
