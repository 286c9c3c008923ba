"""Predict the median house value of a census block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.features.preprocessing import FEATURES
from tablecraft.features.splits import SPLIT_COLUMN, TRAIN, filter_split
from tablecraft.jobs import job
from tablecraft.models.forests import with_tree_score
from tablecraft.models.learners import (
    MAX_TREE_DEPTH,
    fit_linear,
    fit_tree_regressor,
    prepare_training_examples,
)
from tablecraft.models.metrics import compare_regressors
from tablecraft.models.scoring import with_score
from tablecraft.plans.housing.preparation import (
    ID,
    LABEL,
    SEED,
    build_block_preprocessor,
    filter_labelled_blocks,
    split_by_income,
)
from tablecraft.reporting import logger, log_summary
from tablecraft.sources.tables import read_table


@job
def housing_least_squares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit ordinary least squares on all labelled blocks and return the fitted values."""
    blocks = filter_labelled_blocks(read_table(spark, input_dir, "housing_blocks"))
    prepared = build_block_preprocessor().fit(blocks).transform(blocks)
    model = fit_linear(prepared, LABEL)
    # Reuse the RMSE from the training summary to avoid another pass over the data.
    logger.info(
        "RMSE of the fitted house values: %.6g", model.summary.rootMeanSquaredError
    )
    return with_score(prepared, model, "prediction").select(ID, LABEL, "prediction")


@job
def predict_house_values(
    spark: SparkSession,
    input_dir: str,
    *,
    max_depth: int = MAX_TREE_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Predict the value of every labelled block with linear regression and a decision tree.

    Both models are fitted on a stratified 80% training split.
    """
    blocks = split_by_income(
        filter_labelled_blocks(read_table(spark, input_dir, "housing_blocks")), seed
    )
    prepared = (
        build_block_preprocessor().fit(filter_split(blocks, TRAIN)).transform(blocks)
    )
    train = filter_split(prepared, TRAIN)
    examples = prepare_training_examples(train, ID, LABEL)

    prediction_cols = {"linear": "linear_prediction", "tree": "tree_prediction"}
    model_input = prepared.select(ID, SPLIT_COLUMN, LABEL, FEATURES)
    scored = with_score(
        model_input, fit_linear(train, LABEL), prediction_cols["linear"]
    )
    scored = with_tree_score(
        scored, examples, fit_tree_regressor, seed, prediction_cols["tree"], max_depth
    )
    predictions = scored.drop(FEATURES)
    log_summary(
        "House value errors",
        compare_regressors(predictions, LABEL, prediction_cols, [SPLIT_COLUMN]),
    )
    return predictions
