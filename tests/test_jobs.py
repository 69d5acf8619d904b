"""Run the jobs on four datasets, comparing against DuckDB where an equivalent SQL query exists.

Query planning dominates the runtime of small jobs, so the selected jobs run concurrently up front.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from sensorlake.plans import equivalent_sql, discover_jobs
from tests.awkward_fleet import write_extreme_value_fleet, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)

SQL_BY_JOB = equivalent_sql()

# Force multiple input partitions even for tiny files, and use a time zone far from UTC.
STRESS_CONF = {
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

# Expected row counts for jobs that still return rows when all input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "fleet_summary": 1,
    "column_profile": 30,
    "sensor_drift": 6,
    "source_fallback": 4,
}


class JobRun(NamedTuple):
    rows: pa.Table
    plan: str


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs that selected tests need from this fixture; return completed futures by name."""

    def run_job(name):
        result_df = discover_jobs()[name](spark, data_dir)
        return JobRun(plan=get_physical_plan(result_df), rows=result_df.toArrow())

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


@pytest.fixture(scope="module")
def fleet_runs(request, spark, fleet_dir):
    return run_selected_jobs(request, spark, fleet_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF | STRESS_CONF):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir)
    return run_selected_jobs(request, spark, str(data_dir))


@pytest.fixture(scope="module")
def garbled_runs(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("garbled")
    write_extreme_value_fleet(data_dir)
    return run_selected_jobs(request, spark, str(data_dir))


def assert_no_slow_operator(run):
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", run.plan)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_fleet_data(fleet_runs, fleet_dir, name):
    run = fleet_runs[name].result()
    assert_matches_sql(run.rows, SQL_BY_JOB[name], fleet_dir)
    assert_no_slow_operator(run)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases_with_skewed_keys(
    awkward_runs, awkward_dir, name
):
    run = awkward_runs[name].result()
    assert run.rows.num_rows
    assert_matches_sql(run.rows, SQL_BY_JOB[name], awkward_dir)
    assert_no_slow_operator(run)


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(empty_runs, name):
    run = empty_runs[name].result()
    assert run.rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert_no_slow_operator(run)


@pytest.mark.parametrize("name", discover_jobs())
def test_job_does_not_fail_on_extreme_values(garbled_runs, name):
    assert garbled_runs[name].exception() is None
