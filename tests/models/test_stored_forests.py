import shutil
import weakref
from dataclasses import replace
from functools import wraps

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from tablecraft.features.preprocessing import Preprocessor, get_feature_names
from tablecraft.models import learners
from tablecraft.models.forests import Forest, with_forest_score
from tablecraft.models.stored_forests import StoredForest
from tests.support import assert_matches_sql, assert_rows, collect_column

SCHEMA = "id int, signal double, noise double, kind string, y double"
RNG = np.random.default_rng(32)
ROWS = [
    (n, signal, noise, "ab"[n % 2], 3 * signal + 2 * (n % 2))
    for n, (signal, noise) in enumerate(RNG.normal(size=(150, 2)).tolist())
]
# Includes nulls, an unseen category and a duplicate row, none of which are in the training data.
SCORING_ROWS = [
    (None, None, 0.1, None, None),
    *[(7, 2.0, None, "new", None)] * 2,
    *ROWS[:20],
]
THREE_PART_FOREST = Forest(
    learners.fit_forest_regressor, max_depth=5, trees=7, part_nodes=200
)


def fit(train, forest, path, label_col="y"):
    preprocessor = Preprocessor(["signal", "noise"], ["kind"])
    return StoredForest.fit(train, "id", label_col, preprocessor, forest, 1, str(path))


def counted(forest, fitted_seeds, stop_after=None):
    @wraps(forest.learner)
    def learner_spy(examples, **kwargs):
        if len(fitted_seeds) == stop_after:
            raise InterruptedError
        fitted_seeds.append(kwargs["seed"])
        return forest.learner(examples, **kwargs)

    return replace(forest, learner=learner_spy)


def assert_scores_match_in_memory(stored_forest, train, scoring_df, forest, label_col):
    examples = learners.prepare_training_examples(
        stored_forest.preprocessing.transform(train), "id", label_col
    )
    expected_df = with_forest_score(
        stored_forest.preprocessing.transform(scoring_df), examples, forest, 1, "score"
    )
    actual_df = stored_forest.with_score(scoring_df, "score")
    assert_rows(actual_df.select("id", "score"), expected_df.select("id", "score"))
    assert_rows(actual_df.drop("score"), scoring_df)


@pytest.fixture(scope="module")
def train(table):
    return table(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def later(table):
    return table(SCORING_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models") / "forest"


@pytest.fixture(scope="module")
def stored(train, folder):
    return fit(train, THREE_PART_FOREST, folder)


def test_copied_forest_matches_in_memory_scores_and_loads_one_part_at_a_time(
    spark, stored, folder, train, later, tmp_path, monkeypatch
):
    model_refs = []
    original_load = RandomForestRegressionModel.load

    def load_spy(path):
        assert not any(ref() for ref in model_refs)
        model_refs.append(weakref.ref(model := original_load(path)))
        return model

    monkeypatch.setattr(RandomForestRegressionModel, "load", load_spy)
    copied_forest = StoredForest.load(
        spark, str(shutil.copytree(folder, tmp_path / "copy"))
    )
    assert copied_forest.trees == stored.trees == 7 and not model_refs
    assert all(str(tmp_path) in part.folder for part in copied_forest.parts)
    assert_scores_match_in_memory(copied_forest, train, later, THREE_PART_FOREST, "y")
    assert len(model_refs) == 3


def test_interrupted_fit_resumes_without_refitting_completed_parts(
    spark, stored, train, tmp_path
):
    fitted_seeds, path = [], tmp_path / "forest"
    with pytest.raises(InterruptedError):
        fit(train, counted(THREE_PART_FOREST, fitted_seeds, stop_after=2), path)
    assert StoredForest.load(spark, str(path)) is None
    resumed = fit(train.repartition(3), counted(THREE_PART_FOREST, fitted_seeds), path)
    assert len(fitted_seeds) == len(set(fitted_seeds)) == 3
    assert_rows(resumed.splits(), stored.splits())

    # Different training data needs new parts. The previous forest is kept until all are written.
    with pytest.raises(InterruptedError):
        fit(train.filter("id > 0"), counted(THREE_PART_FOREST, [], stop_after=1), path)
    assert StoredForest.load(spark, str(path)).parts == resumed.parts


def test_feature_importance_from_stored_splits_matches_mllib(stored, tmp_path):
    models = [
        RandomForestRegressionModel.load(f"{part.folder}/piece-0")
        for part in stored.parts
    ]
    importances = (
        sum(model.getNumTrees * model.featureImportances.toArray() for model in models)
        / 7
    )
    expected = [
        row
        for row in zip(get_feature_names(stored.preprocessing), importances.tolist())
        if row[1]
    ]
    importance_df = stored.importance()
    assert_rows(importance_df.select("feature", "importance"), expected)
    assert collect_column(importance_df, "feature", "importance_rank")[0] == "signal"
    stored.splits().write.parquet(f"{tmp_path}/forest_splits.parquet")
    assert_matches_sql(importance_df, "forest_importance", tmp_path)


def test_trees_exceeding_part_node_limit_are_stored_in_pieces(train, later, tmp_path):
    labeled_df = train.withColumn("positive", train.y > 1)
    forest = Forest(
        learners.fit_forest_classifier, max_depth=6, trees=2, part_nodes=120
    )
    stored_forest = fit(labeled_df, forest, tmp_path / "forest", "positive")
    pieces = [piece for part in stored_forest.parts for piece in part.facts["pieces"]]
    assert len(pieces) > 4 and max(piece["nodes"] for piece in pieces) <= 120
    assert_scores_match_in_memory(stored_forest, labeled_df, later, forest, "positive")
    totals_df = stored_forest.importance().selectExpr(
        "sum(importance)", "sum(split_count)"
    )
    assert_rows(totals_df, [(1.0, sum(piece["nodes"] // 2 for piece in pieces))])


def test_scoring_empty_input_returns_no_rows(stored, later):
    assert stored.with_score(later.limit(0), "score").collect() == []
