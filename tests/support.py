"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event, get_ident
from typing import Any

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablecraft.operators.literals import small_table
from tablecraft.operators.series import MAX_SERIES_ROWS_SETTING
from tablecraft.plain_sql import load_statement
from tablecraft.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffles(spark: SparkSession, every_jobs: int = 2) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    Each job loses its shuffle output at most once, to stay within Spark's stage attempt limit.
    """
    context, stop_event = spark._jsc.sc(), Event()
    scheduler = context.dagScheduler()
    output_tracker = context.env().mapOutputTracker()

    def drop_shuffle_outputs() -> int:
        loss_count = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.03):
            if scheduler.numTotalJobs() >= last_job_count + every_jobs:
                output_tracker.removeOutputsOnExecutor(context.env().executorId())
                loss_count = loss_count + 1
                last_job_count = scheduler.numTotalJobs()
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 0


def get_forced_split_settings(max_series_rows: int) -> dict[str, Any]:
    """Return settings that force series slicing, splitting and shuffle joins on small tables."""
    return {
        MAX_SERIES_ROWS_SETTING: max_series_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with a raw table's schema, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    records = [dict.fromkeys(columns) | dict(row) for row in rows]
    return small_table(
        spark, [list(record.values()) for record in records], SCHEMAS[name]
    )


def write_input_tables(
    spark: SparkSession, input_dir: Path, **tables: Iterable[Mapping[str, Any]]
) -> str:
    """Write raw tables to an input directory and return its path."""
    for name, rows in tables.items():
        make_raw_table(spark, name, rows).write.parquet(
            f"{input_dir}/{name}.parquet", mode="overwrite"
        )
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def run_reference_sql(name: str, input_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return its result."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(load_statement(name)).df()


def read_csv_parts(csv_dir: Path) -> pd.DataFrame:
    """Recursively read a directory's CSV files with pandas, in path order."""
    return pd.concat(
        map(pd.read_csv, sorted(csv_dir.rglob("*.csv"))), ignore_index=True
    )


def read_export(export_dir: Path, **options: Any) -> pd.DataFrame:
    """Read the files in an export's latest manifest, as a consumer without this library would."""
    names = max(export_dir.glob("_files_*.txt")).read_text().splitlines()
    return pd.concat(
        (pd.read_csv(export_dir / name, **options) for name in names), ignore_index=True
    )


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input row count of each scan stage."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    context.addJobTag(tag)
    try:
        yield counts
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # Long-running sessions evict skipped stages first. These read no rows, so are safe to ignore.
    retained_ids = (
        n
        for job in jobs
        for n in job.stageIds
        if context.statusTracker().getStageInfo(n)
    )
    stages = map(jvm_context.statusStore().lastStageAttempt, retained_ids)
    counts += filter(None, (stage.inputRecords() for stage in stages))


def _sort_key(row: Sequence[Any]) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    inexact = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
    return exact, inexact


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match as multisets, comparing floats to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"


def assert_matches_sql(result: DataFrame, name: str, input_dir: str) -> None:
    """Assert that a result's column names, types and rows match the reference SQL query."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(load_statement(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows(result, expected.fetchall())


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str
) -> list:
    """Evaluate an expression on column ``x`` for each input value."""
    df = small_table(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_maps(
    spark: SparkSession, expression: Column, cases: Mapping, data_type="string"
):
    """Assert that an expression on column ``x`` maps each key in ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def collect_column(
    df: DataFrame, name: str, order_by: str | Sequence[str]
) -> list[Any]:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return a query's physical plan, or the final AQE plan if it has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[Mapping[int, list[str]]]:
    """Record, per thread, the physical plan of every checkpoint and Parquet write."""
    plans: dict[int, list[str]] = defaultdict(list)
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans[get_ident()].append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer: DataFrameWriter, *args: Any, **options: Any) -> None:
        plans[get_ident()].append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_spy)
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans
