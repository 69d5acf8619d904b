"""Test helpers for building small DataFrames and comparing results."""

import io
import math
import threading
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlake.plans import prepend_shared_views
from sensorlake.schema import (
    LINE_SCHEMA,
    RAW_HEADERS,
    REQUEST_SCHEMA,
    SAMPLE_COLUMNS,
    SAMPLE_SCHEMA,
    UPLOAD_SCHEMA,
)
from sensorlake.skew.hot_keys import HOT_KEY_ROWS_SETTING
from sensorlake.skew.joins import BROADCAST_BYTES_SETTING
from sensorlake.sources.published import PublishedTable
from sensorlake.sources.store import SampleStore

EPOCH = datetime(2024, 1, 1, tzinfo=UTC)
HEADER = ",".join(RAW_HEADERS)
TABLE_SCHEMAS = {
    "sensor_samples": SAMPLE_SCHEMA,
    "upload_samples": UPLOAD_SCHEMA,
    "landing_lines": LINE_SCHEMA,
    "report_requests": REQUEST_SCHEMA,
}

# Force the plans for large, skewed data on small tables: treat keys as hot and shuffle lookups.
LARGE_DATA_CONF = {HOT_KEY_ROWS_SETTING: "3", BROADCAST_BYTES_SETTING: "0"}

_STDOUT_LOCK = threading.Lock()


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=SAMPLE_SCHEMA):
    """Build a multi-partition DataFrame from dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def make_drive(veh_id=1, trip=1, step_ms=1000, **series):
    """Build the rows of one drive. Lists supply one value per row; other values are repeated."""
    num_rows = max(
        len(values) for values in series.values() if isinstance(values, list)
    )
    return [
        {"veh_id": veh_id, "trip": trip, "timestamp_ms": i * step_ms}
        | {name: v[i] if isinstance(v, list) else v for name, v in series.items()}
        for i in range(num_rows)
    ]


def upload(rows, landed_day, file_name=None):
    """Add upload metadata to sample dicts, as one file landed ``landed_day`` days after ``EPOCH``."""
    metadata = {
        "file_name": file_name or f"{landed_day}.csv",
        "landed_at": EPOCH + timedelta(landed_day),
    }
    return [
        row | metadata | {"line_no": line_no}
        for line_no, row in enumerate(rows, start=2)
    ]


def make_csv_line(columns=SAMPLE_COLUMNS, **fields):
    """Build a CSV line from the given fields without escaping, leaving all others empty."""
    return ",".join(str(fields.get(name, "")) for name in columns)


def make_valid_csv_line(**fields):
    """Build a CSV line from defaults that pass the quality rule, overridden by ``fields``."""
    return make_csv_line(
        **{"veh_id": 1, "trip": 1, "speed_kmh": 10, "energy_consumption": 1} | fields
    )


def write_csv(path, *lines, line_end="\n"):
    """Write a CSV file with the standard header and the given lines, and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join([HEADER, *lines]).encode())
    return str(path)


def make_line_rows(lines_by_file):
    """Build ``LINE_SCHEMA`` rows from a mapping of file names to their lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def haversine_m(a, b):
    """Return the great-circle distance in metres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def failing_once(when, table_type=PublishedTable):
    """Fail a job just ``before`` or ``after`` it first publishes a table of the given type."""
    original_publish = PublishedTable._publish

    def failing_publish(*args, **kwargs):
        if when == "after":
            original_publish(*args, **kwargs)
        raise InjectedFailure

    with mock.patch.object(table_type, "_publish", failing_publish):
        yield


@contextmanager
def failing_midway(renames_done):
    """Fail a job partway through a commit, after ``renames_done`` file renames."""
    original_rename = PublishedTable._rename

    def failing_rename(table, renames):
        original_rename(table, dict(list(renames.items())[:renames_done]))
        raise InjectedFailure

    with mock.patch.object(SampleStore, "_rename", failing_rename):
        yield


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return map(status_store.lastStageAttempt, stage_ids)


def count_rows_read(spark, action):
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark, action):
    """Run ``action`` and return the number of shuffle records its Spark jobs wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def get_physical_plan(df, mode="formatted"):
    """Return the output of ``df.explain`` as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def query_views(statement, data_dir):
    """Run a statement over the shared SQL views and return its rows as tuples, in query order."""
    table = run_sql(prepend_shared_views(statement), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def values(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.select(columns or table.column_names).columns
    ]
    return sorted(zip(*(column.to_pylist() for column in arrays)), key=_sort_key)


def assert_rows(actual, expected):
    """Assert that two collections of tuples match, ignoring order and floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def _tables_equal(actual, expected):
    """Check exact equality as a fast path for large tables. Return False for nested schemas."""
    if any(pa.types.is_nested(field.type) for field in actual.schema):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    return all(actual[name].equals(expected[name]) for name in actual.column_names)


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    for field in actual.schema:
        assert field.type.id == expected.schema.field(field.name).type.id, field.name
    if not _tables_equal(actual, expected):
        assert_rows(values(actual), values(expected, *actual.column_names))
