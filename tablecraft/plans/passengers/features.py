"""Feature matrix and cross-validation folds shared by the passenger classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.features.preprocessing import (
    Preprocessor,
    explode_features,
    reject_unseen_categories,
)
from tablecraft.features.splits import assign_stratified_folds
from tablecraft.jobs import job
from tablecraft.plans.passengers.cleaning import (
    SPENDING_COLUMNS,
    ID,
    LABEL,
    tidy_passengers,
    filter_training_passengers,
)
from tablecraft.scratch import materialize
from tablecraft.sources.tables import read_table

NUMERIC_COLUMNS = [
    "age",
    *SPENDING_COLUMNS,
    "total_spending",
    "group_position",
    "group_no",
    "cabin_number",
]
CATEGORICAL_COLUMNS = [
    "cryo_sleep",
    "destination",
    "vip",
    "deck",
    "cabin_side",
    "home_planet",
]
NUM_FOLDS = 3


def build_passenger_preprocessor() -> Preprocessor:
    """Return an unfitted preprocessor that scales and one-hot encodes cleaned passengers."""
    return Preprocessor(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, impute=False)


def prepare_passengers(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> tuple[PipelineModel, DataFrame]:
    """Fit the preprocessor on the training set and transform all cleaned passengers."""
    passengers = materialize(
        tidy_passengers(read_table(spark, input_dir, "passengers"))
    )
    pipeline_model = build_passenger_preprocessor().fit(
        filter_training_passengers(passengers)
    )
    if strict:
        reject_unseen_categories(pipeline_model, passengers)
    return pipeline_model, pipeline_model.transform(passengers)


@job
def passenger_feature_matrix(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the scaled numeric and one-hot encoded passenger features as a sparse matrix.

    With ``strict``, the job fails if a passenger has a category not seen in the training set.
    """
    pipeline_model, features_df = prepare_passengers(spark, input_dir, strict)
    return explode_features(pipeline_model, features_df, ID)


@job
def stratified_folds(
    spark: SparkSession, input_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign labelled passengers to contiguous folds, stratified by label."""
    passengers = filter_training_passengers(read_table(spark, input_dir, "passengers"))
    labelled_df = passengers.filter(col(LABEL).isNotNull()).select(ID, LABEL)
    return assign_stratified_folds(labelled_df, LABEL, [ID], folds)
