"""Daily pipeline: refresh the win and goalie histories, then rebuild the model's input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablecraft.jobs import DEFAULT_RUN_DAY, job
from tablecraft.operators.stacking import union_tagged
from tablecraft.plans.hockey.goalie_history import GoalieHistory
from tablecraft.plans.hockey.matchups import export_scoring_table, export_training_table
from tablecraft.plans.hockey.results import refresh_results_from_new_files, win_history
from tablecraft.plans.hockey.schedule import get_fixtures_for_day
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.files import load_table, store_table
from tablecraft.sources.folders import glob_paths, touch
from tablecraft.sources.tables import read_table
from tablecraft.sources.versions import get_current_version


class DailyRun:
    """The daily pipeline steps for one output folder.

    Every step is idempotent, so failure recovery needs no extra state: rerun all steps. Input
    schemas are validated before anything is written. The histories are loaded incrementally,
    reading only unprocessed input files.
    """

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.folder = folder
        self.team_games = read_table(spark, input_dir, "team_games")
        self.shots = read_table(spark, input_dir, "shots")
        self.responses = read_table(spark, input_dir, "feed_responses")
        self.wins = win_history(spark, folder)
        self.goalies = GoalieHistory(spark, folder)

    def run(self, run_day: date, strict: bool = False) -> None:
        """Run all steps in order."""
        self.refresh_wins()
        self.refresh_goalies()
        self.rebuild_tables(run_day, strict)

    def refresh_wins(self) -> int:
        """Insert missing game results and return the number added."""
        return refresh_results_from_new_files(self.spark, self.input_dir, self.folder)

    def refresh_goalies(self) -> int:
        """Ingest new shots and return the number of goalie performances added."""
        return self.goalies.refresh_landed(self.input_dir)

    def rebuild_tables(self, run_day: date, strict: bool = False) -> None:
        """Run data quality checks and write the scoring and training tables as Parquet and CSV."""
        goalies = self.goalies.performances.read()
        fixtures = get_fixtures_for_day(self.responses, run_day)
        scoring = export_scoring_table(
            fixtures, self.team_games, goalies, self.folder, strict
        )
        store_table(scoring, f"{self.folder}/scoring_table")
        training = export_training_table(
            self.team_games, self.wins.read(), goalies, self.folder
        )
        store_table(training, f"{self.folder}/training_table")
        touch(self.spark, self._mark(run_day))

    def has_tables_for(self, run_day: date) -> bool:
        """Return whether the latest run was for ``run_day`` and completed successfully."""
        return bool(glob_paths(self.spark, self._mark(run_day)))

    def _mark(self, run_day: date) -> str:
        """Return the path of the completion marker for ``run_day``.

        The marker is stored in the table that is overwritten first, so a new run invalidates it.
        """
        scoring_path = get_current_version(self.spark, f"{self.folder}/scoring_table")
        return f"{scoring_path}/_COMPLETE_{run_day.isoformat()}"

    def stored(self) -> dict[str, DataFrame]:
        """Read the four output datasets from storage."""
        table_names = ("training_table", "scoring_table")
        return {
            "win_history": self.wins.read(),
            "goalie_history": self.goalies.performances.read(),
            **{
                name: load_table(self.spark, f"{self.folder}/{name}")
                for name in table_names
            },
        }


@job
def daily_matchup_run(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
    strict: bool = False,
) -> DataFrame:
    """Refresh both histories, rebuild the training and scoring tables, and return row counts.

    To recover from a failure, rerun the job with the same output folder.
    """
    pipeline = DailyRun(spark, input_dir, resolve_output_folder(spark, output_dir))
    pipeline.run(run_day, strict)
    row_count = count("*").alias("row_count")
    counts = {name: table.agg(row_count) for name, table in pipeline.stored().items()}
    return union_tagged(counts, "output_name").select("output_name", "row_count")


@job
def daily_restart_drill(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Test failure recovery on a file system: stop after refreshing the win history, then rerun."""
    folder = resolve_output_folder(spark, output_dir)
    DailyRun(spark, input_dir, folder).refresh_wins()
    return daily_matchup_run(spark, input_dir, output_dir=folder, run_day=run_day)
