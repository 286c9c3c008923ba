import pickle

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from tablecraft.models import learners
from tablecraft.models.forests import Forest, plan_tree_batches
from tablecraft.scratch import materialize


def generate_binned_rows(bins_per_feature, num_rows=2_000):
    rng = np.random.default_rng(43)
    bins = rng.integers(
        bins_per_feature, size=(num_rows, len(bins_per_feature))
    ).astype(np.uint8)
    labels = (
        bins[:, 0] + rng.normal(0, bins_per_feature[0], num_rows)
        > bins_per_feature[0] / 2
    ).astype(np.uint8)
    return labels, rng.integers(1, 4, num_rows).astype(np.uint8), bins


def make_sequential_rows(spark, num_rows):
    columns = {"features": array_to_vector(expr("array(sin(id))")), "y": expr("id % 2")}
    return spark.range(0, num_rows, 1, 1).withColumns(columns)


def test_learners_reuse_cached_training_row_count(spark, monkeypatch):
    examples = learners.prepare_training_examples(
        make_sequential_rows(spark, 300), "id", "y"
    )
    assert learners.count_examples(examples.filter("label = 1")) == 150
    monkeypatch.setattr(type(examples), "count", lambda _: pytest.fail("counted again"))
    monkeypatch.setattr(learners, "_fit_classifier", lambda estimator, _: estimator)
    assert learners.fit_logistic(examples).getRegParam() == 1 / 300
    assert learners.fit_linear_svm(examples).getRegParam() == 1e-4
    assert plan_tree_batches(
        examples, Forest(learners.fit_forest_classifier, driver_nodes=9), 1
    )
