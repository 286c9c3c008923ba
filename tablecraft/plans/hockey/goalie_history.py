"""Incrementally update stored goalie performances from shot batches that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablecraft.functions.conditions import any_of, case_when
from tablecraft.jobs import job
from tablecraft.operators.joins import join_anti
from tablecraft.plans.hockey.goalies import (
    COUNT_COLUMNS,
    PERFORMANCE_KEY,
    aggregate_goalie_performances,
    shots_faced,
    with_season_figures,
)
from tablecraft.reporting import logger
from tablecraft.scratch import materialize, resolve_output_folder
from tablecraft.sources.history import apply_diff, diff_rows
from tablecraft.sources.intake import taking_in
from tablecraft.sources.keyed_table import KeyedTable

ADDED, CORRECTED = "added", "corrected"

# A stored performance counts as corrected when any of these columns changes.
_CORRECTABLE_COLUMNS = ("last_in_net", "season_gaa", "season_save_pct")

_IDENTITY_SCHEMA = "game_code long, goalie_id long, goalie_name string, season int, team string, is_home int"
_METRICS_SCHEMA = """
    last_in_net int, season_gaa double, season_save_pct double,
    before_gaa double, before_save_pct double
"""
_SHOT_SCHEMA = f"shot_id bigint, {_IDENTITY_SCHEMA}, game_seconds int, goal int"
_HISTORY_SCHEMA = (
    f"{_IDENTITY_SCHEMA}, {_METRICS_SCHEMA}, shots_faced bigint, goals_allowed bigint"
)
_CHANGE_SCHEMA = f"""
    load_no int, game_code bigint, goalie_id bigint, change_kind string, season int, team string,
    {_METRICS_SCHEMA}
"""


class GoalieHistory:
    """The ``performances``, source ``shots`` and ``changes`` log tables in an output folder.

    Shots are retained so that late-arriving ones update their game and duplicates are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(
            name: str, schema: str, *keys: str, **options: bool
        ) -> KeyedTable:
            return KeyedTable(
                spark, f"{folder}/{name}", schema, keys, keys[0], **options
            )

        shot_key = ("season", "game_code", "shot_id")
        self.shots = make_table(
            "goalie_shots", _SHOT_SCHEMA, *shot_key, append_only=True, bucketed=True
        )
        self.performances = make_table(
            "goalie_history", _HISTORY_SCHEMA, "season", *PERFORMANCE_KEY
        )
        self.changes = make_table(
            "goalie_changes", _CHANGE_SCHEMA, "load_no", *PERFORMANCE_KEY
        )

    def refresh_landed(self, input_dir: str, load_no: int | None = None) -> int:
        """Run :meth:`refresh` on the shot files that have not been ingested yet."""
        with taking_in(self.shots.spark, input_dir, "shots", self.shots.path) as batch:
            return self.refresh(batch.rows, load_no)

    def refresh(self, raw_shots: DataFrame, load_no: int | None = None) -> int:
        """Ingest raw shots and return the number of performances added.

        Changes are logged if ``load_no`` is given. Only games with new shots are reaggregated, and
        season metrics are recomputed from the earliest affected season onward. Shots are written
        last, so a retry after a failure still treats them as new.
        """
        incoming_shots = shots_faced(raw_shots)
        min_season, min_game = map(
            lit, incoming_shots.agg(F.min("season"), F.min("game_code")).first()
        )
        pruning_filter = (col("season") >= min_season) & (col("game_code") >= min_game)
        new_shots = materialize(
            self.shots.match(incoming_shots, "left_anti", among=pruning_filter)
        )
        first_season = new_shots.agg(F.min("season")).first()[0]
        counts = {}
        if first_season is not None:
            diff = self._differences(new_shots, first_season)
            change_log = _build_change_log(diff, load_no)
            counts = dict(change_log.groupBy("change_kind").count().collect())
            if counts and load_no is not None:
                self.changes.upsert(change_log)
            apply_diff(self.performances, diff)
            self.shots.upsert(new_shots)
        added = counts.get(ADDED, 0)
        corrected = counts.get(CORRECTED, 0)
        logger.info(
            "Performances added to the goalie history: %d, corrected: %d",
            added,
            corrected,
        )
        return added

    def _differences(self, new_shots: DataFrame, first_season: int) -> DataFrame:
        existing_shots = self.shots.read(
            matching=new_shots.select("season", "game_code")
        )
        recomputed = aggregate_goalie_performances(
            existing_shots.unionByName(new_shots)
        )
        stored = self.performances.read()
        affected_seasons = stored.filter(col("season") >= first_season)
        unchanged = join_anti(affected_seasons, recomputed, ["game_code"]).select(
            recomputed.columns
        )
        updated = with_season_figures(
            materialize(unchanged.unionByName(recomputed)),
            stored.filter(col("season") < first_season),
        )
        return diff_rows(self.performances, affected_seasons, updated)


def _build_change_log(diff: DataFrame, load_no: int | None) -> DataFrame:
    is_corrected = any_of(
        col("old")[name] != col("new")[name] for name in _CORRECTABLE_COLUMNS
    )
    change_kind = case_when([(col("old").isNull(), ADDED), (is_corrected, CORRECTED)])
    load_no_col = lit(load_no).cast("int").alias("load_no")
    return diff.filter(change_kind.isNotNull()).select(
        load_no_col, change_kind.alias("change_kind"), "new.*"
    )


@job
def refresh_goalie_history(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the stored goalie performances from new shot files and return the full history."""
    history = GoalieHistory(spark, resolve_output_folder(spark, output_dir))
    history.refresh_landed(input_dir)
    return history.performances.read().drop(*COUNT_COLUMNS)


@job
def goalie_history_changes(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    load_no: int = 1,
) -> DataFrame:
    """Ingest new shots as load ``load_no`` and return the change log of all loads so far."""
    history = GoalieHistory(spark, resolve_output_folder(spark, output_dir))
    history.refresh_landed(input_dir, load_no)
    return history.changes.read()
