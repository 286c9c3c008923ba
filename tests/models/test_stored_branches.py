import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tablecraft.features.preprocessing import Preprocessor
from tablecraft.models.forests import Forest, with_forest_score
from tablecraft.models.histograms import NODE_DTYPE
from tablecraft.models.learners import fit_forest_classifier, prepare_training_examples
from tablecraft.models.stored_forests import StoredForest
from tests.support import collect_column

FOREST = Forest(fit_forest_classifier, trees=2, driver_nodes=100)


@pytest.fixture(scope="module")
def train(spark):
    feature_exprs = (f"hash(id, '{name}') / 2e9 AS {name}" for name in "abc")
    return spark.range(0, 8_000, 1, 2).selectExpr(
        "id", *feature_exprs, "a > hash(id) / 1e9 AS y"
    )


@pytest.fixture(scope="module")
def stored(train, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("forest"))
    return StoredForest.fit(
        train, "id", "y", Preprocessor([*"abc"], impute=False), FOREST, 1, path
    )


def test_large_subtrees_are_stored_compactly_without_changing_scores(train, stored):
    (tree_batch,) = stored._groves()
    stored_bytes = tree_batch.branches.agg(F.sum(length("nodes"))).first()[0]
    assert stored_bytes < 2 * tree_batch.splits().count() * NODE_DTYPE.itemsize / 2
    features_df = stored.preprocessing.transform(train)
    expected_df = with_forest_score(
        features_df, prepare_training_examples(features_df, "id", "y"), FOREST, 1, "p"
    )
    assert collect_column(stored.with_score(train, "p"), "p", "id") == collect_column(
        expected_df, "p", "id"
    )
