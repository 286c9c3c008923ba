from contextlib import ExitStack

import pytest

from tablecraft.plans.hockey.teams import team_moving_averages
from tablecraft.plans.outbreak.vaccinations import vaccination_progress
from tablecraft.plans.sales.analysis import sales_ranked_by_price
from tablecraft.plans.trips.stations import trips_with_station_ids
from tablecraft.scratch import LoopState, materialize, get_shared_folder, workspace
from tablecraft.sources.folders import glob_paths
from tests.support import assert_matches_sql, losing_shuffles

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_workspace_deletes_only_its_own_tables(spark):
    with workspace(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(5))
        retained_df = materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(glob_paths(spark, file) for file in temp_files)
    assert retained_df.count() == 5


@pytest.mark.parametrize("keep", [LoopState.checkpoint, LoopState.materialize])
def test_loop_retains_only_latest_checkpoint_and_preserves_input(spark, keep):
    initial_df = materialize(spark.range(3))
    checkpointer = LoopState()
    state_df, initial_paths = initial_df, glob_paths(
        spark, f"{get_shared_folder(spark)}/*"
    )
    for _ in range(3):
        state_df = keep(checkpointer, state_df.selectExpr("id + 1 AS id"))
    assert (
        len(
            set(glob_paths(spark, f"{get_shared_folder(spark)}/*")) - set(initial_paths)
        )
        == 1
    )
    assert sorted(row.id for row in initial_df.union(state_df).collect()) == list(
        range(6)
    )


def test_overlapping_workspaces_restore_session_settings(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(workspace(spark))
        second.enter_context(workspace(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value == "false"


@pytest.mark.parametrize(
    "job",
    [
        sales_ranked_by_price,
        team_moving_averages,
        trips_with_station_ids,
        vaccination_progress,
    ],
)
def test_results_are_correct_after_shuffle_file_loss(spark, data_dir, many_slices, job):
    input_dir = f"{data_dir}/sf0.001"
    with losing_shuffles(spark):
        assert_matches_sql(job(spark, input_dir), job.__name__, input_dir)
