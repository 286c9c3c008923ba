import time
import weakref
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tablecraft.concurrency import ResourceLimiter
from tablecraft.models import learners
from tablecraft.models.forests import Forest, with_forest_score, with_tree_score
from tablecraft.models.learners import prepare_training_examples
from tablecraft.models.scoring import with_score
from tests.support import collect_column

NUM_ROWS = 240
RNG = np.random.default_rng(31)
X = RNG.normal(size=(NUM_ROWS, 3))
Y = 3 * X[:, 0] + X[:, 1] + 0.3 * RNG.normal(size=NUM_ROWS)
IS_TRAIN = np.arange(NUM_ROWS) < 160


@pytest.fixture(scope="module")
def rows(table):
    df = table(
        zip(range(NUM_ROWS), X.tolist(), Y.tolist()),
        "id int, x array<double>, y double",
    )
    return df.withColumns({"features": array_to_vector("x"), "positive": df.y > 0})


def collect_scores(scored_df):
    return np.array(collect_column(scored_df, "score", "id"))


class SpyLearner:
    """Wrap a learner to record each submodel's node count and scores and assert earlier ones were released."""

    def __init__(self, learner, rows):
        self.learner, self.rows = learner, rows
        self.parts, self.nodes, self.scores = [], [], []

    def __call__(self, examples, **params):
        assert not any(model_ref() for model_ref in self.parts)
        model = self.learner(examples, **params)
        self.parts.append(weakref.ref(model))
        self.nodes.append(model.totalNumNodes if "trees" in params else model.numNodes)
        self.scores += [
            collect_scores(with_score(self.rows, model, "score"))
        ] * params.get("trees", 1)
        return model


@pytest.mark.parametrize(
    "learner, label",
    [
        (learners.fit_forest_regressor, "y"),
        (learners.fit_forest_classifier, "positive"),
    ],
)
def test_forest_averages_all_trees_with_one_submodel_in_memory(rows, learner, label):
    spy = SpyLearner(learner, rows)
    examples = prepare_training_examples(rows.filter("id < 160"), "id", label)
    scored_df = with_forest_score(
        rows, examples, Forest(spy, part_nodes=12_000), 1, "score"
    )
    assert scored_df.columns == [*rows.columns, "score"]
    assert len(spy.parts) == 3 and max(spy.nodes) <= 12_000
    assert len(spy.scores) == 100 and len(np.unique(spy.scores, axis=0)) == 3
    np.testing.assert_allclose(collect_scores(scored_df), np.mean(spy.scores, axis=0))


def test_tree_trained_in_subtrees_reaches_single_row_leaves(rows):
    spy = SpyLearner(learners.fit_tree_regressor, rows)
    examples = prepare_training_examples(rows.filter("id < 160"), "id", "y")
    predictions = collect_scores(
        with_tree_score(rows, examples, spy, 1, "score", part_nodes=160)
    )
    assert len(spy.parts) > 3 and max(spy.nodes) <= 160 < sum(spy.nodes)
    assert np.isclose(predictions, Y)[IS_TRAIN].mean() > 0.95
    assert np.std((predictions - Y)[~IS_TRAIN]) < 0.4 * Y.std()


def test_forest_of_oversized_trees_is_accurate_and_deterministic(rows):
    forest = Forest(learners.fit_forest_classifier, trees=2, part_nodes=200)
    train_df = rows.filter("id < 160")
    training_sets = (
        prepare_training_examples(df, "id", "positive")
        for df in (train_df, train_df.repartition(3))
    )
    first, second = (
        collect_scores(with_forest_score(rows, df, forest, 1, "score"))
        for df in training_sets
    )
    np.testing.assert_array_equal(first, second)
    assert (
        set(first) == {0, 0.5, 1} and np.abs(first - (Y > 0))[~IS_TRAIN].mean() < 0.25
    )


def test_unsplittable_rows_form_single_leaf(rows):
    examples = prepare_training_examples(rows.filter("NOT positive"), "id", "positive")
    forest = Forest(learners.fit_forest_classifier, trees=1, part_nodes=64)
    assert not collect_scores(
        with_forest_score(rows, examples, forest, 1, "score")
    ).any()


def test_resource_limiter_enforces_limit_and_runs_oversized_requests_exclusively():
    limiter = ResourceLimiter()
    reservations = []
    snapshots = []

    def hold_reservation(amount):
        with limiter.reserve(amount, limit=10):
            reservations.append(amount)
            time.sleep(0.05)
            snapshots.append(list(reservations))
            reservations.remove(amount)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(hold_reservation, [4, 4, 4, 25, 4, 4, 4, 4]))
    assert (
        all(sum(amounts) <= 10 or amounts == [25] for amounts in snapshots)
        and [4, 4] in snapshots
    )
