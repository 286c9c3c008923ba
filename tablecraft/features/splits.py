"""Train/test splits and cross-validation folds with exact sizes.

Randomness comes from a seeded hash of a unique id, so assignment is deterministic regardless of row
order, partitioning or task retries. ``randomSplit`` and ``sampleBy`` guarantee neither this nor
exact sizes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when, xxhash64

from tablecraft.functions.conditions import case_when
from tablecraft.functions.names import col
from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.ordering import number_rows
from tablecraft.operators.series import Series
from tablecraft.operators.windows import sequence_number
from tablecraft.reporting import logger

SPLIT_COLUMN = "split_name"
FOLD_COLUMN = "fold"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

DEFAULT_HOLDOUT_FRACTION = Fraction(1, 5)
# Holdout fractions apply in order, each to the remaining rows, giving 80/20 and 64/16/20 splits.
TRAIN_TEST = {TEST: DEFAULT_HOLDOUT_FRACTION}
TRAIN_VALIDATION_TEST = {
    TEST: DEFAULT_HOLDOUT_FRACTION,
    VALIDATION: DEFAULT_HOLDOUT_FRACTION,
}

_POSITION_COLUMN = "_place"


def _random_order(id_column: str, seed: int) -> list[Column]:
    return [xxhash64(lit(seed), col(id_column)), col(id_column)]


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(F.col(SPLIT_COLUMN) == split_name)


def random_split(
    df: DataFrame, id_column: str, holdout_fractions: Mapping[str, Fraction], seed: int
) -> DataFrame:
    """Add ``split_name``, applying each holdout fraction to the remaining rows and rounding up."""
    numbered, row_count = number_rows(
        df, _random_order(id_column, seed), _POSITION_COLUMN
    )
    sizes: dict[str, int] = {}
    branches = []
    for name, fraction in holdout_fractions.items():
        sizes[name] = math.ceil(fraction * (row_count - sum(sizes.values())))
        branches.append((F.col(_POSITION_COLUMN) < sum(sizes.values()), name))
    logger.info("Split sizes: %s", {TRAIN: row_count - sum(sizes.values()), **sizes})
    return numbered.withColumn(SPLIT_COLUMN, case_when(branches, TRAIN)).drop(
        _POSITION_COLUMN
    )


def stratified_split(
    df: DataFrame, id_column: str, stratum: str, test_fraction: Fraction, seed: int
) -> DataFrame:
    """Add ``split_name``, keeping each stratum within one row of its proportional test set size.

    Uses systematic sampling: rows are sorted by stratum, randomly ordered within each, and test
    rows are selected at regular intervals. This avoids per-stratum quotas and tasks.
    """
    numbered, row_count = number_rows(
        df, [stratum, *_random_order(id_column, seed)], _POSITION_COLUMN
    )
    test_count = math.ceil(test_fraction * row_count)
    # Cast to decimal because the product overflows 64 bits at a few billion rows.
    scaled_position = F.col(_POSITION_COLUMN).cast("decimal(19,0)") * test_count
    is_test = pmod(scaled_position, max(row_count, 1)) < test_count
    return numbered.withColumn(SPLIT_COLUMN, when(is_test, TEST).otherwise(TRAIN)).drop(
        _POSITION_COLUMN
    )


def fold_by_id(id_column: str, num_folds: int) -> Column:
    """Assign folds round-robin, as an integer id modulo ``num_folds``."""
    return pmod(col(id_column), num_folds).cast("int")


def assign_shuffled_folds(
    df: DataFrame, id_column: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a random ``fold`` column. Fold sizes differ by at most one row."""
    numbered = number_rows(df, _random_order(id_column, seed), _POSITION_COLUMN).rows
    return numbered.withColumn(
        FOLD_COLUMN, fold_by_id(_POSITION_COLUMN, num_folds)
    ).drop(_POSITION_COLUMN)


def assign_consecutive_folds(
    df: DataFrame, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Add ``fold`` as contiguous ranges of the sorted rows; the first folds get the remainder."""
    numbered, row_count = number_rows(df, order_by, _POSITION_COLUMN)
    fold_size, remainder = divmod(row_count, num_folds)
    fold_ends = [
        (fold + 1) * fold_size + min(fold + 1, remainder) for fold in range(num_folds)
    ]
    fold = case_when(
        (F.col(_POSITION_COLUMN) < end, fold) for fold, end in enumerate(fold_ends)
    )
    return numbered.withColumn(FOLD_COLUMN, fold).drop(_POSITION_COLUMN)


def assign_stratified_folds(
    df: DataFrame, label: str, order_by: Sequence[str], num_folds: int
) -> DataFrame:
    """Add ``fold`` as contiguous ranges within each class, preserving class proportions."""
    numbered = sequence_number(
        df, Series([label], order_by), _POSITION_COLUMN, length="_class_size"
    )
    fold = integer_divide(
        num_folds * (F.col(_POSITION_COLUMN) - 1), F.col("_class_size")
    )
    return numbered.withColumn(FOLD_COLUMN, fold.cast("int")).drop(
        _POSITION_COLUMN, "_class_size"
    )
