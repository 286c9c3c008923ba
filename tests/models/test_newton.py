import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import expr

from tablecraft.models import learners, newton
from tablecraft.models.scoring import with_score
from tablecraft.scratch import checkpoint
from tests.support import collect_column


@pytest.fixture(scope="module")
def examples(spark):
    # Collinear features: two numeric values, their sum, a constant and a full one-hot encoding.
    features_sql = (
        "sin(id), 9 * cos(3 * id), sin(id) + 9 * cos(3 * id), 0, id % 2, 1 - id % 2"
    )
    columns = {
        "features": array_to_vector(expr(f"array({features_sql})")),
        "label": expr("double(sin(id) + id % 2 + sin(7 * id) > 0.8)"),
    }
    return checkpoint(spark.range(0, 600, 1, 6).withColumns(columns))


def test_logistic_on_large_input_matches_mllib_in_few_passes(examples, monkeypatch):
    def summed_spy(blocks, weights):
        calls.append(weights)
        return original_summed(blocks, weights)

    calls = []
    original_summed = newton._summed
    expected = learners.fit_logistic(examples.coalesce(1))
    monkeypatch.setattr(learners, "TALL_ROWS", 100)
    monkeypatch.setattr(newton, "_summed", summed_spy)
    monkeypatch.delattr(JavaEstimator, "_fit_java")
    actual = learners.fit_logistic(examples)
    assert len(calls) <= 10
    np.testing.assert_allclose(actual.coefficients, expected.coefficients, atol=1e-5)
    probs = (
        collect_column(with_score(examples, model, "p"), "p", "id")
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*probs, atol=1e-6)


def test_logistic_on_large_single_class_input_predicts_probability_one(
    examples, monkeypatch
):
    monkeypatch.setattr(learners, "TALL_ROWS", 100)
    model = learners.fit_logistic(examples.filter("label = 1"))
    assert set(collect_column(with_score(examples, model, "p"), "p", "id")) == {1.0}


def test_linear_svm_on_large_input_reduces_partitions_and_keeps_all_rows(
    examples, monkeypatch
):
    monkeypatch.setattr(learners, "TALL_ROWS", 100)
    monkeypatch.setattr(learners, "_fit_classifier", lambda _, df: df)
    train_df = learners.fit_linear_svm(examples)
    assert (train_df.rdd.getNumPartitions(), train_df.count()) == (4, 600)
