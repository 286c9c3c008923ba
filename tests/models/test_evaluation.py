import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, expr

from tablecraft.models import curves, metrics
from tests.support import NAN, assert_rows

SCHEMA = "label boolean, score double"


def test_regression_errors_distinguish_null_group_from_total(table):
    values = [("a", 1.0, 4.0), (None, 1.0, 2.0), ("b", NAN, 0.0)]
    df = table(values, "g string, y double, p double")
    assert_rows(
        metrics.regression_errors(df, "y", "p", ["g"], with_total=True),
        [
            (False, "a", 1, 9.0, 3.0),
            (False, None, 1, 1.0, 1.0),
            (True, None, 2, 5.0, 5**0.5),
        ],
    )
    empty_input_errors = metrics.regression_errors(
        df.limit(0), "y", "p", ["g"], with_total=True
    )
    assert_rows(empty_input_errors, [(True, None, 0, None, None)])


def test_empty_confusion_matrix_cells_and_undefined_metrics_are_zero(table):
    df = table([(True, 0.5), (False, 0.2)], SCHEMA)
    strict, inclusive = (
        metrics.apply_threshold("score", 0.5, flag) for flag in (False, True)
    )
    confusion_matrix = metrics.confusion_counts(df, "label", strict)
    assert_rows(confusion_matrix, [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)])
    assert metrics.classification_metrics(df, "label", strict).first()[-4:] == (
        0.5,
        0,
        0,
        0,
    )
    assert metrics.classification_metrics(df, "label", inclusive).first()[-4:] == (
        1,
        1,
        1,
        1,
    )


def test_log_loss_is_finite_for_confident_misclassification(table):
    loss = metrics.log_loss("label", "score")
    assert_rows(table([(True, 0.5), (False, 0.5)], SCHEMA).agg(loss), [(math.log(2),)])
    assert 30 < table([(True, 0.0)], SCHEMA).agg(loss).first()[0] < math.inf


def test_auc_gives_half_credit_for_ties(table):
    df = table(
        [(False, 0.1), (False, 0.4), (True, 0.4), (True, 0.8), (True, NAN)], SCHEMA
    )
    counts = curves.threshold_counts(df, "label", "score")
    assert_rows(curves.area_under_roc(counts), [(2, 2, 0.875)])


def test_curves_match_brute_force_and_mllib(table, many_slices):
    rng = np.random.default_rng(4)
    labels = rng.random(400) < 0.4
    scores = np.round(labels + rng.normal(size=400), 1) + 0.0
    df = table(zip(labels.tolist(), scores.tolist()), SCHEMA)
    counts = curves.threshold_counts(df, "label", "score")
    assert_rows(
        counts.select(
            "threshold", "precision_score", "recall_score", "false_positive_rate"
        ),
        [
            (
                t,
                labels[scores >= t].mean(),
                *((scores[c] >= t).mean() for c in (labels, ~labels)),
            )
            for t in np.unique(scores)
        ],
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    expected = evaluator.evaluate(df.withColumn("label", col("label").cast("double")))
    assert curves.area_under_roc(counts).first().auc == pytest.approx(expected)


def test_threshold_selection_handles_non_monotonic_precision(table):
    df = table(
        [(False, 0.9), (True, 0.8), (True, 0.7), (True, 0.6), (False, 0.1)], SCHEMA
    )
    counts = curves.threshold_counts(df, "label", "score")
    assert curves.lowest_threshold_at_precision(counts, 0.75).first().threshold == 0.6
    assert curves.lowest_threshold_at_precision(counts, 0.8).collect() == []
    assert_rows(
        curves.match_operating_point(counts, counts, 0.75), [(1.0, 0.5, 0.9, 0.0)]
    )
    assert curves.match_operating_point(counts, counts, 0.8).collect() == []


def test_approximate_auc_is_accurate_for_clustered_and_tied_scores(spark):
    df = spark.range(60_000).selectExpr(
        "id % 3 AS shape",
        "id % 3 = 2 OR id % 10 < 3 AS label",
        "randn(1) + int(label) AS signal",
    )
    score = expr("IF(shape = 0, exp(40 * signal), round(signal))")
    counts = curves.threshold_counts(df, "label", score, ["shape"])
    exact_df = curves.area_under_roc(counts, ["shape"])
    approx_df = curves.approximate_area_under_roc(df, "label", score, ["shape"])
    for expected, actual in zip(
        sorted(exact_df.collect()), sorted(approx_df.collect()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual.auc_estimate == pytest.approx(expected.auc, abs=0.002)
