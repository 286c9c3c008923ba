"""Score test passengers with a persisted random forest fitted on the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.jobs import job
from tablecraft.models.forests import Forest
from tablecraft.models.learners import MAX_TREE_DEPTH, fit_forest_classifier
from tablecraft.models.permutation import forest_permutation_importance
from tablecraft.models.stored_forests import StoredForest
from tablecraft.plans.passengers.classifiers import FOREST, SEED
from tablecraft.plans.passengers.cleaning import (
    ID,
    LABEL,
    tidy_passengers,
    filter_training_passengers,
)
from tablecraft.plans.passengers.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    build_passenger_preprocessor,
)
from tablecraft.reporting import log_summary
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.files import write_csv
from tablecraft.sources.tables import read_table


@job
def predict_test_passengers(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    refit: bool = False,
    max_depth: int = MAX_TREE_DEPTH,
) -> DataFrame:
    """Predict whether each cleaned test passenger is transported, and export the predictions.

    Uses the model saved in the output folder. If there is none, or ``refit`` is set, a model is
    first fitted on the training set. An interrupted fit resumes after its last completed part.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    cleaned_df = tidy_passengers(read_table(spark, input_dir, "passengers"))
    passengers = materialize(
        cleaned_df.select(
            ID, "source_file", LABEL, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
        )
    )
    model_path = f"{output_folder}/passenger_forest"
    model = None if refit else StoredForest.load(spark, model_path)
    if model is None:
        train_df = filter_training_passengers(passengers)
        forest = Forest(fit_forest_classifier, max_depth)
        model = StoredForest.fit(
            train_df,
            ID,
            LABEL,
            build_passenger_preprocessor(),
            forest,
            SEED,
            model_path,
        )
        log_summary(
            "Features of the forest", model.importance().orderBy("importance_rank")
        )

    scored_df = model.with_score(
        passengers.filter(col("source_file") == "test"), FOREST.name
    )
    probability = col(FOREST.name).alias("forest_probability")
    predictions = scored_df.select(ID, FOREST.predicted.alias(LABEL), probability)
    write_csv(predictions.select(ID, LABEL), f"{output_folder}/transported_passengers")
    return predictions


@job
def passenger_permutation_importance(
    spark: SparkSession,
    input_dir: str,
    *,
    max_depth: int = MAX_TREE_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Rank the forest's features by the increase in held-out Brier score when each is permuted."""
    train_df = filter_training_passengers(
        materialize(tidy_passengers(read_table(spark, input_dir, "passengers")))
    )
    forest = Forest(fit_forest_classifier, max_depth)
    return forest_permutation_importance(
        train_df, ID, LABEL, build_passenger_preprocessor(), forest, seed
    )
