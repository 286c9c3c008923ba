"""Permutation importance: measure how much a model's loss increases when a raw input is permuted.

Fully grown trees also split on noise, so gain-based importance is biased toward high-cardinality
inputs. Held-out loss avoids this bias, and evaluates a categorical input as a whole rather than
per indicator column.

All permuted copies are scored as one DataFrame. A forest trained in parts is therefore trained
only once, and each part is released after scoring as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    desc,
    explode,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tablecraft.features.preprocessing import FEATURES, Preprocessor
from tablecraft.features.splits import (
    TEST,
    TRAIN,
    TRAIN_TEST,
    random_split,
    filter_split,
)
from tablecraft.functions.names import col, cols
from tablecraft.functions.numbers import finite
from tablecraft.models.forests import Forest, with_forest_score
from tablecraft.models.learners import prepare_training_examples
from tablecraft.operators.ordering import number_rows, add_surrogate_ids
from tablecraft.scratch import materialize

PERMUTED_INPUT_COL = "shuffled_input"

_PLACE = "_place"
_DONOR = "_donor"
_SCORE = "_score"


def build_permuted_copies(
    df: DataFrame, id_column: str, input_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return the original rows plus one copy per input, with that ``shuffled_input`` permuted.

    Rows are ordered by a seeded hash of their unique IDs, and values are cyclically shifted by one
    row. Every value, including null, is therefore used exactly once, regardless of partitioning.
    """
    order_by = [
        xxhash64(lit(PERMUTED_INPUT_COL), lit(seed), col(id_column)),
        col(id_column),
    ]
    indexed_df, row_count = number_rows(df, order_by, _PLACE)
    next_index = (F.col(_PLACE) + 1) % max(row_count, 1)
    shifted_df = indexed_df.select(
        next_index.alias(_PLACE), struct(*cols(input_cols)).alias(_DONOR)
    )
    input_name = explode(array(*map(lit, [None, *input_cols])))
    permuted_cols = {
        name: when(F.col(PERMUTED_INPUT_COL) == name, F.col(_DONOR)[name]).otherwise(
            col(name)
        )
        for name in input_cols
    }
    permuted_df = (
        indexed_df.join(shifted_df, _PLACE)
        .withColumn(PERMUTED_INPUT_COL, input_name)
        .withColumns(permuted_cols)
    )
    return permuted_df.select(*cols(df.columns), PERMUTED_INPUT_COL)


def loss_increases(scored_df: DataFrame, id_column: str, loss: Column) -> DataFrame:
    """Rank inputs by mean per-row loss increase, given scored :func:`build_permuted_copies` output.

    Ties are broken by name. The ``standard_error`` of the mean is null for a single row.
    """
    losses_df = scored_df.select(
        col(id_column).alias("id"), PERMUTED_INPUT_COL, loss.alias("loss")
    )
    baseline_loss = F.max(when(F.col(PERMUTED_INPUT_COL).isNull(), F.col("loss"))).over(
        Window.partitionBy("id")
    )
    loss_delta = F.col("loss") - F.col("own")
    importance_df = (
        losses_df.withColumn("own", baseline_loss)
        .filter(F.col(PERMUTED_INPUT_COL).isNotNull())
        .groupBy(PERMUTED_INPUT_COL)
        .agg(
            count(loss_delta).alias("row_count"),
            avg("own").alias("base_loss"),
            avg(loss_delta).alias("loss_increase"),
            try_divide(stddev_samp(loss_delta), sqrt(count(loss_delta))).alias(
                "standard_error"
            ),
        )
    )
    order_by = [desc("loss_increase"), PERMUTED_INPUT_COL]
    return add_surrogate_ids(materialize(importance_df), order_by, "importance_rank")


def forest_permutation_importance(
    df: DataFrame,
    id_column: str,
    label: str,
    preprocessor: Preprocessor,
    forest: Forest,
    seed: int,
) -> DataFrame:
    """Train a forest on 80% of the labelled rows and return :func:`loss_increases` for the rest.

    The loss is the squared error, which for a boolean label is the Brier score.
    """
    ratio_cols = [name for pair in preprocessor.ratios.values() for name in pair]
    referenced_cols = [
        *preprocessor.numeric,
        *ratio_cols,
        *preprocessor.categorical,
        *preprocessor.passthrough,
    ]
    input_cols = list(dict.fromkeys(referenced_cols))
    input_df = df.select(
        *cols([id_column, *input_cols]), col(label).cast("double").alias(label)
    )
    split_df = random_split(
        input_df.filter(finite(label).isNotNull()), id_column, TRAIN_TEST, seed
    )
    train_df = materialize(filter_split(split_df, TRAIN))
    test_df = filter_split(split_df, TEST)

    preprocessing = preprocessor.fit(train_df)
    examples = prepare_training_examples(
        preprocessing.transform(train_df), id_column, label
    )
    permuted_df = materialize(
        build_permuted_copies(test_df, id_column, input_cols, seed)
    )
    features_df = preprocessing.transform(permuted_df).select(
        *cols([id_column, label]), PERMUTED_INPUT_COL, FEATURES
    )
    scored_df = with_forest_score(features_df, examples, forest, seed, _SCORE)
    return loss_increases(scored_df, id_column, (col(label) - F.col(_SCORE)) ** 2)
