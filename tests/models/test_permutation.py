from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tablecraft.features.preprocessing import Preprocessor
from tablecraft.models.forests import Forest
from tablecraft.models.learners import fit_forest_regressor
from tablecraft.models.permutation import (
    forest_permutation_importance,
    loss_increases,
    build_permuted_copies,
)
from tablecraft.plans.passengers import features, predictions
from tests.support import assert_matches_sql, assert_rows

SCHEMA = "id int, signal double, noise double, kind string, y double"
FEATURE_COLUMNS = ["signal", "noise", "kind"]
ROWS = [
    (n, signal, noise, ["a", "b", None][n % 3], 3 * signal + 3 * (n % 3 == 0))
    for n, (signal, noise) in enumerate(
        np.random.default_rng(33).normal(size=(400, 2)).tolist()
    )
]


def test_each_copy_permutes_one_feature_independently_of_partitioning(table):
    df = table(ROWS, SCHEMA)
    copies = build_permuted_copies(df, "id", FEATURE_COLUMNS, 1).collect()
    assert_rows([row[:-1] for row in copies if row.shuffled_input is None], ROWS)
    for idx, name in enumerate(FEATURE_COLUMNS, start=1):
        permuted = [row[:-1] for row in copies if row.shuffled_input == name]
        assert Counter(row[idx] for row in permuted) == Counter(
            row[idx] for row in ROWS
        )
        assert_rows(
            *([row[:idx] + row[idx + 1 :] for row in rows] for rows in (permuted, ROWS))
        )
    assert all(
        row.noise != ROWS[row.id][2] for row in copies if row.shuffled_input == "noise"
    )
    assert_rows(
        build_permuted_copies(df.repartition(3), "id", FEATURE_COLUMNS, 1), copies
    )


@pytest.mark.parametrize("count", [0, 1, len(ROWS)])
def test_loss_increases_match_reference_sql(table, tmp_path, count):
    copies_df = build_permuted_copies(
        table(ROWS[:count], SCHEMA), "id", FEATURE_COLUMNS, 1
    )
    scored_df = copies_df.withColumn("loss", expr("pow(y - 3 * signal, 2)"))
    scored_df.write.parquet(f"{tmp_path}/scored_copies.parquet")
    assert_matches_sql(
        loss_increases(scored_df, "id", col("loss")), "loss_increases", tmp_path
    )


def test_permutation_importance_fits_forest_once_and_ranks_noise_last(table):
    batch_sizes = []

    def learner(examples, **kwargs):
        batch_sizes.append(kwargs["trees"])
        return fit_forest_regressor(examples, **kwargs)

    df = table([*ROWS, (-1, 0.0, 0.0, "a", None)], SCHEMA)
    preprocessor = Preprocessor(["signal", "noise"], ["kind"])
    forest = Forest(learner, max_depth=7, trees=12, part_nodes=1_600)
    importance_df = forest_permutation_importance(
        df, "id", "y", preprocessor, forest, 1
    )
    signal, kind, noise = importance_df.orderBy("importance_rank").collect()
    assert batch_sizes == [6, 6] and signal.row_count == len(ROWS) / 5
    assert (signal.shuffled_input, kind.shuffled_input) == ("signal", "kind")
    assert kind.loss_increase > 3 * kind.standard_error
    assert abs(noise.loss_increase) < 0.1 * kind.loss_increase


@pytest.mark.parametrize(
    "rank, inputs",
    [
        (
            predictions.passenger_permutation_importance,
            features.NUMERIC_COLUMNS + features.CATEGORICAL_COLUMNS,
        ),
    ],
)
def test_jobs_rank_all_features_and_top_feature_is_significant(
    spark, sample_dir, rank, inputs
):
    importance_pdf = rank(spark, sample_dir).orderBy("importance_rank").toPandas()
    assert (
        sorted(importance_pdf.shuffled_input) == sorted(inputs)
        and importance_pdf.row_count.nunique() == 1
    )
    assert importance_pdf.loss_increase.is_monotonic_decreasing
    assert importance_pdf.loss_increase[0] > 2 * importance_pdf.standard_error[0]
