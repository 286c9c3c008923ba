"""MLlib learners. The iterative ones take the output of :func:`prepare_training_examples`."""

from __future__ import annotations

import math
from weakref import WeakKeyDictionary

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import stddev_pop

from tablecraft.errors import DataQualityError
from tablecraft.features.preprocessing import FEATURES
from tablecraft.functions.names import col
from tablecraft.models.newton import fit_logistic_weights
from tablecraft.scratch import checkpoint

# The maximum depth that MLlib supports.
MAX_TREE_DEPTH = 30

FOREST_TREES = 100

# Between these bounds, the task count and the rows per task scale at the same rate.
MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 100_000

# A dataset is *tall* if it has more than TALL_ROWS rows and at most TALL_FEATURES features. Linear
# models do so little work per row on such data that task overhead dominates unless tasks are large.
TALL_ROWS, TALL_FEATURES = 50_000, 64
_TALL_ROWS_PER_TASK, _MIN_TALL_TASKS = 250_000, 4

LABEL = "label"
_SINGULARITY_EPSILON = 1e-11
_NO_ROWS_MESSAGE = "There are no rows to learn from"

# Training examples are checkpointed and immutable, so cached row counts never go stale.
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def prepare_training_examples(
    train: DataFrame, id_column: str, label: str
) -> DataFrame:
    """Repartition and checkpoint rows with a ``features`` vector for training.

    Tree learners sample per partition, so each row's partition and position are determined by its
    unique id. The same rows and seed then produce the same model regardless of input partitioning.
    The result is checkpointed so that an iterative fit survives executor loss.
    """
    row_count = train.count()
    if not row_count:
        raise DataQualityError(_NO_ROWS_MESSAGE)
    labeled_df = train.select(
        col(id_column), FEATURES, col(label).cast("double").alias(LABEL)
    )
    examples = checkpoint(repartition_examples(labeled_df, row_count))
    _row_count_cache[examples] = row_count
    return examples


def count_examples(examples: DataFrame) -> int:
    """Return the row count, which is cached for the output of :func:`prepare_training_examples`."""
    return _row_count_cache.get(examples) or examples.count()


def repartition_examples(examples: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by the id (first column), scaling partitions with ``row_count``."""
    row_id = col(examples.columns[0])
    num_partitions = math.ceil(
        max(math.sqrt(row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK)
    )
    return examples.repartition(num_partitions, row_id).sortWithinPartitions(row_id)


def round_features_for_trees(examples: DataFrame) -> DataFrame:
    """Round features to float32 so summation-order noise in fitted statistics can't sway splits."""
    return examples.withColumn(
        FEATURES, array_to_vector(vector_to_array(FEATURES, "float32"))
    )


def fit_linear(train: DataFrame, label: str) -> regression.LinearRegressionModel:
    """Fit ordinary least squares with an intercept. The input may have any partitioning.

    Solves the normal equations in one pass for up to 4,096 features, and uses L-BFGS beyond that.
    A full set of one-hot indicators makes the problem singular. A ridge term close to rounding
    error selects the minimum-norm solution without affecting the fitted values.
    """
    examples = train.select(FEATURES, col(label).cast("double").alias(LABEL))
    label_stddev = examples.agg(stddev_pop(LABEL)).first()[0]
    if label_stddev is None:
        raise DataQualityError(_NO_ROWS_MESSAGE)
    ridge = _SINGULARITY_EPSILON * label_stddev
    return regression.LinearRegression(regParam=ridge, maxIter=1_000, tol=1e-12).fit(
        examples
    )


def fit_logistic(
    examples: DataFrame, inverse_penalty: float = 1.0
) -> classification.LogisticRegressionModel:
    """Fit an L2-regularised logistic regression.

    Minimises ``inverse_penalty`` times the summed log loss plus half the sum of squared weights.
    Tall datasets use Newton's method, which converges in far fewer passes than L-BFGS.
    """
    row_count, num_features = _get_shape(examples)
    learner = classification.LogisticRegression(
        regParam=1 / (inverse_penalty * row_count),
        standardization=False,
        maxIter=1_000,
        tol=1e-12,
    )
    if not _is_tall(row_count, num_features):
        return _fit_classifier(learner, examples)
    examples = _coalesce_tall_examples(examples, row_count)
    if (
        weights := fit_logistic_weights(
            examples, LABEL, num_features, 1 / inverse_penalty
        )
    ) is None:
        return _fit_classifier(learner, examples)
    java_model = learner._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        learner.uid,
        Vectors.dense(weights[:-1]),
        float(weights[-1]),
    )
    return classification.LogisticRegressionModel(java_model)


def fit_linear_svm(
    examples: DataFrame, penalty: float = 1e-4
) -> classification.LinearSVCModel:
    """Fit a linear classifier with hinge loss and an L2 penalty."""
    # Hinge loss is not smooth, so a tighter tolerance only adds passes over the data.
    learner = classification.LinearSVC(
        regParam=penalty, standardization=False, tol=1e-4
    )
    row_count, num_features = _get_shape(examples)
    if _is_tall(row_count, num_features):
        examples = _coalesce_tall_examples(examples, row_count)
    return _fit_classifier(learner, examples)


def fit_tree_regressor(
    examples: DataFrame, seed: int, max_depth: int = MAX_TREE_DEPTH
) -> regression.DecisionTreeRegressionModel:
    """Fit a single regression tree, by default to MLlib's maximum depth.

    Such a tree has up to one leaf per row, and MLlib holds a model in a single process. The
    ``forests`` module therefore calls this learner, and the two below, on one part at a time.
    """
    learner = regression.DecisionTreeRegressor(
        maxDepth=max_depth, cacheNodeIds=True, seed=seed
    )
    return learner.fit(round_features_for_trees(examples))


def fit_forest_regressor(
    examples: DataFrame,
    seed: int,
    max_depth: int = MAX_TREE_DEPTH,
    trees: int = FOREST_TREES,
    bootstrap: bool = True,
) -> regression.RandomForestRegressionModel:
    """Fit a random forest regressor that considers all features at each split."""
    params = _build_forest_params(seed, max_depth, trees, bootstrap)
    learner = regression.RandomForestRegressor(**params, featureSubsetStrategy="all")
    return learner.fit(round_features_for_trees(examples))


def fit_forest_classifier(
    examples: DataFrame,
    seed: int,
    max_depth: int = MAX_TREE_DEPTH,
    trees: int = FOREST_TREES,
    bootstrap: bool = True,
) -> classification.RandomForestClassificationModel:
    """Fit a random forest classifier that predicts probabilities for classes 0 and 1."""
    params = _build_forest_params(seed, max_depth, trees, bootstrap)
    learner = classification.RandomForestClassifier(
        **params, featureSubsetStrategy="sqrt"
    )
    # Declare the label as binary, since the examples may contain only one class.
    label_metadata = {"ml_attr": {"type": "binary"}}
    return _fit_classifier(
        learner, round_features_for_trees(examples).withMetadata(LABEL, label_metadata)
    )


def _get_shape(examples: DataFrame) -> tuple[int, int]:
    """Return the row count and the number of features."""
    row_count = count_examples(examples)
    return row_count, row_count and len(examples.select(FEATURES).first()[0])


def _is_tall(row_count: int, num_features: int) -> bool:
    return row_count > TALL_ROWS and num_features <= TALL_FEATURES


def _coalesce_tall_examples(examples: DataFrame, row_count: int) -> DataFrame:
    return examples.coalesce(
        max(math.ceil(row_count / _TALL_ROWS_PER_TASK), _MIN_TALL_TASKS)
    )


def _fit_classifier(learner: Estimator, examples: DataFrame) -> Model:
    """Fit a model and drop its training summary, which would serialize the session into each task.

    Spark 4.1 cannot serialize a session once an ``Observation`` has been used in it.
    """
    model = learner.fit(examples)
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def _build_forest_params(
    seed: int, max_depth: int, trees: int, bootstrap: bool
) -> dict[str, int]:
    # Caching each row's node id avoids sending the partial trees to executors on every pass.
    return dict(
        seed=seed,
        maxDepth=max_depth,
        numTrees=trees,
        bootstrap=bootstrap,
        cacheNodeIds=True,
    )
