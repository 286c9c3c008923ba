"""Predict which passengers are transported, and compare classifiers by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecraft.concurrency import map_concurrently
from tablecraft.features.preprocessing import FEATURES
from tablecraft.features.splits import FOLD_COLUMN, assign_stratified_folds
from tablecraft.jobs import job
from tablecraft.models.curves import (
    area_under_roc,
    lowest_threshold_at_precision,
    threshold_counts,
)
from tablecraft.models.forests import Forest, with_forest_score
from tablecraft.models.learners import (
    MAX_TREE_DEPTH,
    fit_forest_classifier,
    fit_linear_svm,
    fit_logistic,
    prepare_training_examples,
)
from tablecraft.models.metrics import (
    CONFUSION_COUNTS,
    RATE_METRICS,
    apply_threshold,
    classification_metrics,
    confusion_counts,
)
from tablecraft.models.scoring import with_score
from tablecraft.models.validation import cross_val_predict
from tablecraft.operators.stacking import explode_rows
from tablecraft.plans.passengers.cleaning import ID, LABEL, filter_training_passengers
from tablecraft.plans.passengers.features import NUM_FOLDS, prepare_passengers
from tablecraft.reporting import log_summary
from tablecraft.scratch import checkpoint

SEED = 42
TARGET_PRECISION = 0.9

_CURVE_METRICS = ("auc", "recall_at_90_precision")
_THRESHOLD_METRICS = (
    "threshold",
    "tp",
    "fp",
    "positives",
    "negatives",
    "precision_score",
    "recall_score",
    "false_positive_rate",
)


class Classifier(NamedTuple):
    """A model's score column name and its decision threshold."""

    name: str
    threshold: float

    @property
    def predicted(self) -> Column:
        """The predicted class: true when the score exceeds the threshold."""
        return apply_threshold(self.name, self.threshold)


LOGISTIC = Classifier("logistic", 0.5)
LINEAR_SVM = Classifier("linear_svm", 0.0)
FOREST = Classifier("forest", 0.5)

_LINEAR_LEARNERS = {LOGISTIC: fit_logistic, LINEAR_SVM: fit_linear_svm}


def out_of_fold_scores(
    prepared: DataFrame, linear_classifiers: Sequence[Classifier], max_depth: int
) -> DataFrame:
    """Score training passengers out of fold with a random forest and the given linear models."""
    forest = Forest(fit_forest_classifier, max_depth)

    def fit_and_score(train: DataFrame, held_out: DataFrame) -> DataFrame:
        examples = prepare_training_examples(train, ID, LABEL)
        tasks = [
            partial(with_forest_score, held_out, examples, forest, SEED, FOREST.name),
            *(
                partial(_LINEAR_LEARNERS[classifier], examples)
                for classifier in linear_classifiers
            ),
        ]
        scored, *models = map_concurrently(
            train.sparkSession, lambda task: task(), tasks
        )
        for classifier, model in zip(linear_classifiers, models):
            scored = with_score(scored, model, classifier.name)
        return scored.drop(FEATURES)

    # Checkpoint because fold assignment reads its input twice.
    labelled = checkpoint(
        filter_training_passengers(prepared).select(ID, LABEL, FEATURES)
    )
    return cross_val_predict(
        assign_stratified_folds(labelled, LABEL, [ID], NUM_FOLDS), fit_and_score
    )


def _unpivot_scores(scores: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    return explode_rows(
        scores,
        (
            {"model": c.name, "score": col(c.name), "predicted": c.predicted}
            for c in classifiers
        ),
        keep=[LABEL],
    )


def compare_scores(scores: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Return one row of pooled metrics for each classifier."""
    unpivoted = _unpivot_scores(scores, classifiers)
    counts = threshold_counts(unpivoted, LABEL, "score", ["model"])
    recall_at_precision = lowest_threshold_at_precision(
        counts, TARGET_PRECISION, ["model"]
    ).select("model", col("recall_score").alias("recall_at_90_precision"))
    return (
        classification_metrics(unpivoted, LABEL, "predicted", ["model"])
        .join(area_under_roc(counts, ["model"]), "model")
        .join(recall_at_precision, "model", "left")
        .withColumnRenamed("case_count", "row_count")
        .select(
            "model",
            "row_count",
            "positives",
            *CONFUSION_COUNTS,
            *RATE_METRICS,
            *_CURVE_METRICS,
        )
    )


@job
def classify_passengers(
    spark: SparkSession, input_dir: str, *, max_depth: int = MAX_TREE_DEPTH
) -> DataFrame:
    """Score each training passenger out of fold with a linear SVM and a random forest."""
    _, prepared = prepare_passengers(spark, input_dir)
    scores = out_of_fold_scores(prepared, [LINEAR_SVM], max_depth)
    fold_metrics = classification_metrics(
        scores, LABEL, LINEAR_SVM.predicted, [FOLD_COLUMN]
    )
    log_summary(
        "Accuracy of the linear model",
        fold_metrics.select(FOLD_COLUMN, "accuracy").orderBy(FOLD_COLUMN),
    )
    log_summary(
        "Confusion of the linear model",
        confusion_counts(scores, LABEL, LINEAR_SVM.predicted),
    )
    log_summary("Out-of-fold metrics", compare_scores(scores, [LINEAR_SVM, FOREST]))
    return scores.select(
        ID,
        LABEL,
        FOLD_COLUMN,
        col(LINEAR_SVM.name).alias("svm_margin"),
        LINEAR_SVM.predicted.alias("svm_predicted"),
        col(FOREST.name).alias("forest_probability"),
        FOREST.predicted.alias("forest_predicted"),
    )


@job
def compare_passenger_classifiers(
    spark: SparkSession, input_dir: str, *, max_depth: int = MAX_TREE_DEPTH
) -> DataFrame:
    """Compare logistic regression, linear SVM and random forest by their out-of-fold metrics."""
    _, prepared = prepare_passengers(spark, input_dir)
    linear_classifiers = [LOGISTIC, LINEAR_SVM]
    return compare_scores(
        out_of_fold_scores(prepared, linear_classifiers, max_depth),
        [*linear_classifiers, FOREST],
    )


@job
def passenger_classifier_curves(
    spark: SparkSession, input_dir: str, *, max_depth: int = MAX_TREE_DEPTH
) -> DataFrame:
    """Compute each classifier's exact precision-recall and ROC curves from out-of-fold scores."""
    _, prepared = prepare_passengers(spark, input_dir)
    linear_classifiers = [LOGISTIC, LINEAR_SVM]
    unpivoted = _unpivot_scores(
        out_of_fold_scores(prepared, linear_classifiers, max_depth),
        [*linear_classifiers, FOREST],
    )
    curves = threshold_counts(unpivoted, LABEL, "score", ["model"])
    svm_curve = curves.filter(col("model") == LINEAR_SVM.name)
    operating_point = lowest_threshold_at_precision(svm_curve, TARGET_PRECISION).select(
        "threshold", "recall_score"
    )
    log_summary(
        f"Lowest threshold of the linear model with precision {TARGET_PRECISION}",
        operating_point,
    )
    return curves.select("model", *_THRESHOLD_METRICS)


@job
def passenger_logistic_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit L2 logistic regression on the training set and score both train and test passengers."""
    _, prepared = prepare_passengers(spark, input_dir)
    model = fit_logistic(
        prepare_training_examples(filter_training_passengers(prepared), ID, LABEL)
    )
    return with_score(prepared, model, "probability").select(
        ID, "source_file", "probability"
    )
