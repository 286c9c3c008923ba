"""Tests for model jobs, including their accuracy on held-out data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, substring_index, when
from tablecraft.plans.hockey import backtest, betting
from tablecraft.plans.housing.values import housing_least_squares, predict_house_values
from tablecraft.plans.passengers import classifiers as passengers
from tablecraft.plans.passengers.predictions import predict_test_passengers
from tablecraft.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_export,
    run_reference_sql,
)

pytestmark = pytest.mark.slow


def relative_rmse(pdf, label_col, prediction_col):
    return (
        math.sqrt(((pdf[label_col] - pdf[prediction_col]) ** 2).mean())
        / pdf[label_col].std()
    )


def test_house_value_predictions_match_numpy_least_squares(spark, hostile_dir):
    predictions_pdf = housing_least_squares(spark, hostile_dir).toPandas()
    blocks_pdf = predictions_pdf.merge(
        run_reference_sql("housing_prepared_features", hostile_dir)
    )
    category_indices = blocks_pdf.proximity_slot.fillna(-1).to_numpy(int)
    design_matrix = np.column_stack(
        [
            blocks_pdf.filter(like="z_"),
            category_indices[:, None] == np.unique(category_indices),
        ]
    )
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, blocks_pdf.median_house_value)[0]
    )
    np.testing.assert_allclose(blocks_pdf.prediction, expected, atol=0.001)


def test_house_value_models(spark, sample_dir):
    blocks_pdf = predict_house_values(spark, sample_dir).toPandas()
    train_pdf, test_pdf = (
        blocks_pdf[blocks_pdf.split_name == name] for name in ("train", "test")
    )
    label_col = "median_house_value"
    assert len(test_pdf) == math.ceil(len(blocks_pdf) / 5)
    assert relative_rmse(test_pdf, label_col, "linear_prediction") < 0.7
    tree_rmse, linear_rmse = (
        relative_rmse(train_pdf, label_col, f"{m}_prediction")
        for m in ("tree", "linear")
    )
    assert tree_rmse < linear_rmse


def test_saved_random_forest_predicts_held_out_passengers(spark, sample_dir, tmp_path):
    def predict(passengers_df, name):
        passengers_df.write.parquet(f"{tmp_path}/{name}/passengers.parquet")
        return predict_test_passengers(
            spark, f"{tmp_path}/{name}", output_dir=f"{tmp_path}/out"
        )

    labeled_df = read_table(spark, sample_dir, "passengers").where(
        "transported IS NOT NULL"
    )
    is_train = crc32(substring_index("passenger_id", "_", 1)) % 4 > 0
    split = when(is_train, "train").otherwise("test")
    label = when(is_train, col("transported"))
    train_test_df = labeled_df.withColumns({"source_file": split, "transported": label})
    predictions_df = predict(train_test_df, "both")
    assert_rows(predict(train_test_df.where(~is_train), "only_test"), predictions_df)

    exported_pdf = read_export(
        tmp_path / "out" / "transported_passengers", dtype={"passenger_id": str}
    )
    assert_rows(
        exported_pdf.itertuples(index=False),
        predictions_df.select("passenger_id", "transported"),
    )
    expected_ids = run_reference_sql(
        "clean_passengers", f"{tmp_path}/only_test"
    ).passenger_id
    assert sorted(exported_pdf.passenger_id) == sorted(expected_ids)
    true_labels = dict(labeled_df.select("passenger_id", "transported").collect())
    assert (
        exported_pdf.transported == exported_pdf.passenger_id.map(true_labels)
    ).mean() > 0.68


def test_passenger_probabilities_match_l2_logistic_regression(spark, sample_dir):
    entries_pdf = run_reference_sql("passenger_feature_matrix", sample_dir)
    features_pdf = entries_pdf.pivot(
        index="passenger_id", columns="feature", values="feature_value"
    )
    passengers_pdf = (
        run_reference_sql("clean_passengers", sample_dir)
        .set_index("passenger_id")
        .loc[features_pdf.index]
    )
    design_matrix = np.column_stack(
        [np.ones(len(features_pdf)), features_pdf.fillna(0)]
    )
    is_train = (passengers_pdf.source_file == "train").to_numpy()
    x = design_matrix[is_train]
    y = passengers_pdf.transported[is_train].to_numpy(float)
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * features_pdf.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * p * (1 - p) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty @ weights)
    scores_pdf = passengers.passenger_logistic_scores(spark, sample_dir).toPandas()
    actual = scores_pdf.set_index("passenger_id").probability[features_pdf.index]
    np.testing.assert_allclose(
        actual, 1 / (1 + np.exp(-design_matrix @ weights)), atol=1e-5
    )


def test_classifier_metrics_and_curves_match_passenger_scores(spark, sample_dir):
    scores_pdf = passengers.classify_passengers(spark, sample_dir).toPandas()
    metrics_pdf = passengers.compare_passenger_classifiers(spark, sample_dir).toPandas()
    metrics_pdf = metrics_pdf.set_index("model")
    assert (metrics_pdf.auc >= 0.75).all() and (
        metrics_pdf.row_count == len(scores_pdf)
    ).all()
    assert (metrics_pdf.tp + metrics_pdf.fn == metrics_pdf.positives).all()
    for model, column in {
        "linear_svm": "svm_predicted",
        "forest": "forest_predicted",
    }.items():
        accuracy = (scores_pdf[column] == scores_pdf.transported).mean()
        assert metrics_pdf.accuracy[model] == pytest.approx(accuracy)

    curves = passengers.passenger_classifier_curves(spark, sample_dir).toPandas()
    curves = dict(
        list(curves.sort_values("threshold", ascending=False).groupby("model"))
    )
    for model, points in curves.items():
        auc = np.trapezoid([0, *points.recall_score], [0, *points.false_positive_rate])
        assert auc == pytest.approx(metrics_pdf.auc[model])
    for model, column in {
        "linear_svm": "svm_margin",
        "forest": "forest_probability",
    }.items():
        predicted_positive = (
            np.unique(scores_pdf[column])[::-1, None] <= scores_pdf[column].to_numpy()
        )
        true_positives = predicted_positive @ scores_pdf.transported.to_numpy(int)
        np.testing.assert_array_equal(curves[model].tp, true_positives)
        np.testing.assert_allclose(
            curves[model].precision_score,
            true_positives / predicted_positive.sum(axis=1),
        )


def test_betting_returns_match_reference_sql_on_backtested_games(
    spark, sample_dir, tmp_path
):
    games_df = backtest.backtest_matchup_predictions(spark, sample_dir)
    games_df.write.parquet(f"{tmp_path}/backtested_games.parquet")
    season_returns_df = betting.matchup_betting_returns(spark, sample_dir)
    assert_matches_sql(season_returns_df, "settled_bets", tmp_path)
    assert not season_returns_df.where("bets > 0").isEmpty()
