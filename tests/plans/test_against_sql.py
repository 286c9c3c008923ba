"""Compare each job that can be expressed in SQL against its reference query, run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import get_ident

import pytest

from tablecraft.jobs import get_all_jobs
from tablecraft.plain_sql import list_sql_files
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    session_settings,
    get_forced_split_settings,
    stored_plans,
)

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_sql_files()]

# Matches joins without equi-join keys, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window (.*\n){1,2}.*SinglePartition"
)


def check_job(spark, name, input_dir, plans):
    plans[get_ident()].clear()
    result_df = JOBS[name](spark, input_dir)
    for plan in [*plans[get_ident()], get_physical_plan(result_df)]:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert_matches_sql(result_df, name, input_dir)


@pytest.fixture(
    scope="module", params=["sample", pytest.param("hostile", marks=pytest.mark.slow)]
)
def checks(request, spark):
    """Run the selected job checks concurrently, forcing series splitting on the dirty dataset."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    settings = (
        get_forced_split_settings(max_series_rows=10)
        if request.param == "hostile"
        else {}
    )
    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    job_names = [case["name"] for case in cases if case["checks"] == request.param]
    with (
        session_settings(spark, settings),
        stored_plans(spark) as plans,
        ThreadPoolExecutor(6) as pool,
    ):
        yield {
            name: pool.submit(check_job, spark, name, input_dir, plans)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
