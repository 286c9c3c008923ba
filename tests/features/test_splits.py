import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, desc

from tablecraft.features import splits
from tests.support import assert_rows, collect_column

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.mark.parametrize(
    "rows, sizes", [(100, (64, 16, 20)), (11, (6, 2, 3)), (1, (0, 0, 1))]
)
def test_nested_split_has_exact_sizes(spark, rows, sizes):
    split_df = splits.random_split(
        spark.range(rows), "id", splits.TRAIN_VALIDATION_TEST, seed=1
    )
    counts = Counter(row.split_name for row in split_df.collect())
    assert (counts["train"], counts["validation"], counts["test"]) == sizes


def test_split_assignment_depends_only_on_seed(spark):
    def get_holdout(df, seed):
        return splits.filter_split(
            splits.random_split(df, "id", splits.TRAIN_TEST, seed), "test"
        )

    df = spark.range(2_000)
    holdout_df = get_holdout(df, 1)
    assert_rows(holdout_df, get_holdout(df.orderBy(desc("id")).repartition(3), 1))
    assert holdout_df.intersect(get_holdout(df, 2)).count() < 140
    assert holdout_df.agg(avg("id")).first()[0] == pytest.approx(1_000, abs=100)


def test_stratified_split_is_proportional_within_one_row(table):
    sizes = {"big": 203, "mid": 41, "tiny": 2, "single": 1, None: 9}
    df = table(enumerate(Counter(sizes).elements()), "id int, band string")
    split_df = splits.stratified_split(
        df, "id", "band", splits.DEFAULT_HOLDOUT_FRACTION, seed=4
    )
    holdout_counts = Counter(
        row.band for row in splits.filter_split(split_df, "test").collect()
    )
    total = sum(sizes.values())
    assert holdout_counts.total() == math.ceil(total / 5)
    for band, size in sizes.items():
        assert abs(holdout_counts[band] - size * holdout_counts.total() / total) < 1


def test_fold_assignment(spark):
    df = spark.range(8).withColumn("label", col("id") >= 3)

    def collect_folds(assigned_df):
        return collect_column(assigned_df, "fold", "id")

    assert collect_folds(splits.assign_consecutive_folds(df, ["id"], 3)) == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
    ]
    assert collect_folds(splits.assign_consecutive_folds(df, ["id"], 10)) == list(
        range(8)
    )
    assert collect_folds(splits.assign_stratified_folds(df, "label", ["id"], 3)) == [
        0,
        1,
        2,
        0,
        0,
        1,
        1,
        2,
    ]
    assert Counter(
        collect_folds(splits.assign_shuffled_folds(df, "id", 3, seed=1))
    ) == {0: 3, 1: 3, 2: 2}
