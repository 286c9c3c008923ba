"""Score rows with full-depth trees without holding the whole model in memory.

A full-depth tree has about two nodes per row, and MLlib builds its models on the driver, so a
forest is trained in parts of a few trees each. Each part adds its predictions to a materialized
column and is then released. A tree too large for one part is trained as subtrees: its top levels
partition the rows into regions, and each region gets its own subtree. No rows or levels are
dropped.

Every node still passes through the driver with this approach. Above ``driver_nodes`` total nodes,
this library's own learners therefore train and keep their trees on the executors instead; see the
``branches`` module.

These forests are single-use. The ``stored_forests`` module persists a forest for later scoring.
"""

from __future__ import annotations

import gc
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablecraft.concurrency import ResourceLimiter
from tablecraft.models.branches import Grove, Growth, Nursery, with_grove_vote
from tablecraft.models.learners import (
    FOREST_TREES,
    MAX_TREE_DEPTH,
    count_examples,
    fit_forest_classifier,
    fit_forest_regressor,
    fit_tree_regressor,
    repartition_examples,
)
from tablecraft.models.scoring import with_score
from tablecraft.operators.stacking import union_all
from tablecraft.reporting import logger
from tablecraft.scratch import LoopState, Materializer, workspace

# A million nodes use about 0.5 GB of memory during training.
MAX_PART_NODES = 1_000_000

# Forests with up to this many nodes in total are trained with MLlib.
MAX_DRIVER_NODES = 1_000_000

# Concurrent folds block rather than hold more than this many nodes in memory.
MAX_HELD_NODES_SETTING = "spark.tablecraft.maxHeldNodes"
DEFAULT_MAX_HELD_NODES = 4_000_000

# Takes training examples, a seed and a maximum depth, like the tree learners in ``learners``.
Learner = Callable[..., Model]
Result = TypeVar("Result")

_MAX_TOP_LEVELS = 5
_VOTES = "_votes"
_VOTE = "_vote"
_REGION = "_region"

_held_nodes_limiter = ResourceLimiter()

# Maps each learner to a factory that builds its tree training settings from a maximum depth.
_GROWTH_BY_LEARNER = {
    fit_forest_classifier: partial(Growth, few_features=True),
    fit_forest_regressor: Growth,
    fit_tree_regressor: partial(Growth, bootstrap=False, own_bins=True),
}


@dataclass(frozen=True)
class Forest:
    """Settings for a random forest that ``learner`` trains at most ``part_nodes`` nodes at a time.

    Like the seed, the two node limits affect which forest is trained, but not its quality.
    """

    learner: Learner
    max_depth: int = MAX_TREE_DEPTH
    trees: int = FOREST_TREES
    part_nodes: int = MAX_PART_NODES
    driver_nodes: int = MAX_DRIVER_NODES


class Piece(NamedTuple):
    """A model's position in a part: its path of ``regions`` and whether it has child subtrees."""

    regions: tuple[str, ...] = ()
    is_crown: bool = False


# Callback invoked with each model. It must not keep a reference to the model.
Visitor = Callable[[Piece, Model], None]


class Part(NamedTuple):
    """A batch of ``trees``. ``show`` passes each subtree to a visitor, parents first."""

    trees: int
    show: Callable[[Visitor], None]


def with_forest_score(
    rows: DataFrame, examples: DataFrame, forest: Forest, seed: int, name: str
) -> DataFrame:
    """Train a forest on ``examples`` and add the mean prediction of its trees to ``rows``.

    The prediction is a regression value or the positive-class probability. The rows and their
    predictions are materialized.
    """
    if tree_batches := plan_tree_batches(examples, forest, seed):
        return with_grove_vote(rows, tree_batches, name)
    return with_mean_prediction(rows, plan_forest_parts(examples, forest, seed), name)


def with_tree_score(
    rows: DataFrame,
    examples: DataFrame,
    learner: Learner,
    seed: int,
    name: str,
    max_depth: int = MAX_TREE_DEPTH,
    part_nodes: int = MAX_PART_NODES,
    driver_nodes: int = MAX_DRIVER_NODES,
) -> DataFrame:
    """Score rows like :func:`with_forest_score`, using a single tree without bootstrapping."""
    single_tree = Forest(learner, max_depth, 1, part_nodes, driver_nodes)
    if tree_batches := plan_tree_batches(examples, single_tree, seed):
        return with_grove_vote(rows, tree_batches, name)
    fit_and_visit = partial(
        _fit_subtrees, examples, learner, max_depth, part_nodes, seed
    )
    return with_mean_prediction(rows, [Part(1, fit_and_visit)], name)


def plan_tree_batches(
    examples: DataFrame, forest: Forest, seed: int
) -> list[Callable[[Materializer], Grove]]:
    """Split a forest into batches to train on the executors, or return ``[]`` if not applicable."""
    total_nodes = forest.trees * _max_node_count(
        count_examples(examples), forest.max_depth
    )
    if total_nodes <= forest.driver_nodes or forest.learner not in _GROWTH_BY_LEARNER:
        return []
    tree_params = _GROWTH_BY_LEARNER[forest.learner](forest.max_depth)
    return Nursery(examples, tree_params, forest.trees, seed).groves()


def plan_forest_parts(examples: DataFrame, forest: Forest, seed: int) -> list[Part]:
    """Split a forest into independent parts, each trained lazily when its ``show`` is called."""
    nodes_per_tree = _max_node_count(count_examples(examples), forest.max_depth)

    def fit_and_visit(num_trees: int, part_seed: int, visit: Visitor) -> None:
        learner = partial(forest.learner, trees=num_trees)
        if nodes_per_tree <= forest.part_nodes:
            fit = partial(learner, examples, seed=part_seed, max_depth=forest.max_depth)
            run_with_temporary_model(
                examples.sparkSession,
                num_trees * nodes_per_tree,
                fit,
                partial(visit, Piece()),
            )
        else:
            bootstrap_df = examples.sample(
                withReplacement=True, fraction=1.0, seed=part_seed
            )
            subtree_learner = partial(learner, bootstrap=False)
            _fit_subtrees(
                bootstrap_df,
                subtree_learner,
                forest.max_depth,
                forest.part_nodes,
                part_seed,
                visit,
            )

    num_parts = math.ceil(forest.trees / max(forest.part_nodes // nodes_per_tree, 1))
    part_sizes = (len(range(i, forest.trees, num_parts)) for i in range(num_parts))
    rng = random.Random(seed)
    return [
        Part(size, partial(fit_and_visit, size, rng.getrandbits(31)))
        for size in part_sizes
    ]


def with_mean_prediction(
    rows: DataFrame, parts: Sequence[Part], name: str
) -> DataFrame:
    """Score ``rows`` with each part in turn and add the mean prediction over all trees."""
    scored_df = rows.withColumn(_VOTES, lit(0.0))
    checkpointer = LoopState()
    for part in parts:
        if part.trees > 1:
            scored_df = _add_part_predictions(scored_df, part, checkpointer.materialize)
        else:
            with workspace(rows.sparkSession) as materialize:
                scored_df = checkpointer.materialize(
                    _add_part_predictions(scored_df, part, materialize)
                )
    num_trees = sum(part.trees for part in parts)
    logger.info("%d trees voted, in %d parts", num_trees, len(parts))
    return scored_df.withColumn(name, col(_VOTES) / num_trees).drop(_VOTES)


def run_with_temporary_model(
    spark: SparkSession,
    num_nodes: int,
    get_model: Callable[[], Model],
    action: Callable[[Model], Result],
) -> Result:
    """Wait for node capacity, train or load a model, run ``action`` on it, then release it."""
    limit = spark.conf.get(MAX_HELD_NODES_SETTING, str(DEFAULT_MAX_HELD_NODES))
    with _held_nodes_limiter.reserve(num_nodes, int(limit)):
        result = action(get_model())
        # The JVM retains the model until Python collects the reference cycles among its handles.
        gc.collect()
    return result


def _max_node_count(row_count: int, depth: int) -> int:
    return 2 * min(row_count, 2**depth) - 1


def _add_part_predictions(
    rows: DataFrame, part: Part, materialize: Materializer
) -> DataFrame:
    """Add a part's predictions to the running sum. Subtrees only score the rows routed to them."""
    routed_dfs: dict[tuple[str, ...], DataFrame] = {}
    scored_dfs: list[DataFrame] = []

    def apply_subtree(location: Piece, model: Model) -> None:
        regions = location.regions
        region_df = (
            _filter_region(routed_dfs[regions[:-1]], regions[-1]) if regions else rows
        )
        if location.is_crown:
            routed_dfs[regions] = materialize(_assign_regions(region_df, model))
        else:
            prediction_sum = col(_VOTES) + part.trees * col(_VOTE)
            scored_df = with_score(region_df, model, _VOTE)
            scored_dfs.append(
                materialize(scored_df.withColumn(_VOTES, prediction_sum).drop(_VOTE))
            )

    part.show(apply_subtree)
    return union_all(scored_dfs)


def _fit_subtrees(
    examples: DataFrame,
    learner: Learner,
    max_depth: int,
    piece_nodes: int,
    seed: int,
    visit: Visitor,
) -> None:
    """Train one tree as subtrees. Each subtree re-bins its rows, so deeper splits are finer."""
    spark = examples.sparkSession
    rng = random.Random(seed)
    checkpointer = LoopState()

    def fit_region(
        regions: tuple[str, ...], region_df: DataFrame, row_count: int, depth: int
    ) -> None:
        train_df = checkpointer.checkpoint(repartition_examples(region_df, row_count))
        fit = partial(learner, train_df, seed=rng.getrandbits(31))
        num_nodes = _max_node_count(row_count, depth)
        if num_nodes <= piece_nodes:
            run_with_temporary_model(
                spark,
                num_nodes,
                partial(fit, max_depth=depth),
                partial(visit, Piece(regions)),
            )
            return

        def route_rows(top_model: Model) -> DataFrame:
            visit(Piece(regions, is_crown=True), top_model)
            return materialize(_assign_regions(train_df, top_model))

        top_levels = min(
            math.ceil(math.log2(num_nodes / piece_nodes)) + 1, _MAX_TOP_LEVELS, depth
        )
        routed_df = run_with_temporary_model(
            spark,
            _max_node_count(row_count, top_levels),
            partial(fit, max_depth=top_levels),
            route_rows,
        )
        region_sizes = sorted(routed_df.groupBy(_REGION).count().collect())
        # Rows that no split can separate become a leaf, regardless of their count.
        remaining_depth = depth - top_levels if len(region_sizes) > 1 else 0
        for region, size in region_sizes:
            fit_region(
                (*regions, region),
                _filter_region(routed_df, region),
                size,
                remaining_depth,
            )

    with workspace(spark) as materialize:
        fit_region((), examples, examples.count(), max_depth)


def _assign_regions(rows: DataFrame, top_model: Model) -> DataFrame:
    """Add each row's leaf as its region, sorted so that a region filter can skip the others."""
    top_model.setLeafCol(_REGION)
    routed_df = top_model.transform(rows).withColumn(
        _REGION, col(_REGION).cast("string")
    )
    prediction_columns = set(routed_df.columns) - {*rows.columns, _REGION}
    return routed_df.drop(*prediction_columns).sortWithinPartitions(_REGION)


def _filter_region(routed_df: DataFrame, region: str) -> DataFrame:
    return routed_df.filter(col(_REGION) == region).drop(_REGION)
