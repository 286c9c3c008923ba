"""Regression and classification metrics. Class labels and predictions are boolean expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.functions.numbers import finite, safe_divide
from tablecraft.operators.stacking import explode_rows, melt, union_tagged

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
RATE_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has a finite loss.
_MIN_PROBABILITY = 1e-15


def regression_errors(
    df: DataFrame,
    label: ColumnLike,
    prediction: ColumnLike,
    by: Sequence[str] = (),
    with_total: bool = False,
) -> DataFrame:
    """Return ``row_count``, ``mse`` and ``rmse`` over rows with a finite label and prediction.

    ``with_total`` adds a grand total row, distinguished from a null group by ``is_total``.
    """
    errors_df = df.select(
        *cols(by), ((finite(label) - finite(prediction)) ** 2).alias("_squared")
    )
    sums_df = (
        errors_df.filter(F.col("_squared").isNotNull())
        .groupBy(cols(by))
        .agg(count("*").alias("row_count"), F.sum("_squared").alias("_squared"))
    )
    if with_total:
        total_df = sums_df.agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            F.sum("_squared").alias("_squared"),
        )
        sums_df = union_tagged({False: sums_df, True: total_df}, "is_total")
        by = ["is_total", *by]
    mse = safe_divide("_squared", "row_count")
    return sums_df.select(
        *cols(by), "row_count", mse.alias("mse"), sqrt(mse).alias("rmse")
    )


def compare_regressors(
    df: DataFrame, label: str, predictions: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute regression errors for several prediction columns in one pass, keyed by ``model``."""
    columns = {model: col(name) for model, name in predictions.items()}
    long_df = melt(df, columns, [*by, label], name="model", value="_prediction")
    return regression_errors(long_df, label, "_prediction", ["model", *by])


def apply_threshold(
    score: ColumnLike, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Predict the positive class for scores above the threshold, or at it too if ``inclusive``."""
    return col(score) >= threshold if inclusive else col(score) > threshold


def confusion_counts(
    df: DataFrame, label: ColumnLike, predicted: ColumnLike
) -> DataFrame:
    """Return ``case_count`` per confusion matrix cell, with ``actual`` and ``predicted`` as 0/1."""

    def build_cell(y_true: int, y_pred: int) -> dict[str, object]:
        in_cell = (col(label) == bool(y_true)) & (col(predicted) == bool(y_pred))
        return {"actual": y_true, "predicted": y_pred, "case_count": count_if(in_cell)}

    return explode_rows(
        df, (build_cell(y_true, y_pred) for y_true in (0, 1) for y_pred in (0, 1))
    )


def classification_metrics(
    df: DataFrame, label: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion counts, accuracy, precision, recall and F1. Undefined rates are 0."""
    y_true, y_pred = col(label), col(predicted)
    counts_df = df.groupBy(cols(by)).agg(
        count_if(y_true & y_pred).alias("tp"),
        count_if(~y_true & y_pred).alias("fp"),
        count_if(y_true & ~y_pred).alias("fn"),
        count_if(~y_true & ~y_pred).alias("tn"),
    )
    tp, fp, fn, tn = cols(CONFUSION_COUNTS)
    case_count = tp + fp + fn + tn
    rates = {
        "accuracy": safe_divide(tp + tn, case_count),
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return counts_df.withColumns({"case_count": case_count, **rates}).fillna(
        0.0, RATE_METRICS
    )


def log_loss(label: ColumnLike, probability: ColumnLike) -> Column:
    """Return an aggregate of the mean negative natural log of the true class's probability."""
    true_class_prob = when(col(label), col(probability)).otherwise(1 - col(probability))
    return avg(-log(greatest(true_class_prob, lit(_MIN_PROBABILITY))))
