from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc
from tablecraft.models import learners
from tablecraft.models.learners import prepare_training_examples
from tablecraft.models.scoring import with_score
from tests.support import assert_rows, collect_column

NUM_ROWS = 300
RNG = np.random.default_rng(6)
FLAG = RNG.random(NUM_ROWS) < 0.5
# Features: signal, noise, a constant, and two indicators that are collinear with the intercept.
X = np.column_stack([RNG.normal(size=(NUM_ROWS, 2)), np.zeros(NUM_ROWS), FLAG, ~FLAG])
Y = 1e5 * (3 * X[:, 0] + X[:, 3] + RNG.normal(size=NUM_ROWS))
DESIGN_MATRIX = np.column_stack([X, np.ones(NUM_ROWS)])


@pytest.fixture(scope="module")
def rows(table):
    df = table(
        zip(range(NUM_ROWS), X.tolist(), Y.tolist()),
        "id int, x array<double>, y double",
    )
    return df.withColumns({"features": array_to_vector("x"), "positive": col("y") > 0})


def scores(df, model):
    return np.array(collect_column(with_score(df, model, "score"), "score", "id"))


def test_least_squares_is_exact_with_collinear_features(rows):
    predictions = scores(rows, learners.fit_linear(rows, "y"))
    np.testing.assert_allclose(
        predictions, DESIGN_MATRIX @ np.linalg.lstsq(DESIGN_MATRIX, Y)[0], atol=1e-4
    )


def test_logistic_regression_converges_to_regularized_optimum(rows):
    weights = np.zeros(6)
    penalty = np.diag([1.0] * 5 + [0.0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-DESIGN_MATRIX @ weights))
        gradient = DESIGN_MATRIX.T @ (probs - (Y > 0)) + penalty @ weights
        weights -= np.linalg.solve(
            DESIGN_MATRIX.T * probs * (1 - probs) @ DESIGN_MATRIX + penalty, gradient
        )
    model = learners.fit_logistic(prepare_training_examples(rows, "id", "positive"))
    np.testing.assert_allclose(scores(rows, model), probs, atol=1e-6)


@pytest.mark.parametrize(
    "learner",
    [
        learners.fit_logistic,
        learners.fit_linear_svm,
        partial(learners.fit_forest_classifier, seed=1, max_depth=2, trees=2),
    ],
)
def test_classifiers_can_score_after_session_uses_observation(rows, learner):
    rows.observe(Observation(), count("*")).collect()
    assert (
        len(scores(rows, learner(prepare_training_examples(rows, "id", "positive"))))
        == NUM_ROWS
    )


def test_forest_is_independent_of_partitioning(rows):
    forests = [
        learners.fit_forest_regressor(
            prepare_training_examples(df, "id", "y"), seed=1, max_depth=3
        )
        for df in (rows.coalesce(1), rows.orderBy(desc("y")).repartition(5))
    ]
    np.testing.assert_array_equal(*(scores(rows, forest) for forest in forests))


def test_trees_are_fully_grown_by_default(rows):
    examples = prepare_training_examples(rows, "id", "y")
    assert (
        learners.fit_tree_regressor(examples, seed=1).numNodes + 1
    ) / 2 > 0.85 * NUM_ROWS
    assert (
        max(
            tree.depth for tree in learners.fit_forest_regressor(examples, seed=1).trees
        )
        > 10
    )
