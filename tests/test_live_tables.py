"""Tests for live tables with late data, failures and varying micro-batch boundaries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.schema import UPLOAD_SCHEMA
from sensorlake.session import PARTITIONS_SETTING, shuffle_partitions
from sensorlake.sources.published import MicroBatch, PlainTable
from sensorlake.streaming.event_time import DrivingSessions, SpeedingWindows
from sensorlake.streaming.live import stream_uploads
from sensorlake.streaming.replay import replay
from sensorlake.streaming.screening import DeduplicatedUploads, LateRows, RpmAlerts
from sensorlake.streaming.vehicles import (
    DriveDistances,
    LastPositions,
    VehicleSummaries,
)
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_drive,
    failing_once,
    make_df,
    haversine_m,
    settings,
    upload,
    values,
)

MINUTE_MS = 60_000
JOBS = [
    LastPositions,
    VehicleSummaries,
    DriveDistances,
    SpeedingWindows,
    DrivingSessions,
    DeduplicatedUploads,
    LateRows,
    RpmAlerts,
]


def make_drive_at_minutes(minutes, **overrides):
    defaults = {
        "day_num": 10.0,
        "speed_kmh": 90,
        "engine_rpm": 4000,
        "energy_consumption": 1,
    }
    timestamps = [minute * MINUTE_MS for minute in minutes]
    positions = {"latitude": [1 + minute % 3 for minute in minutes], "longitude": 1}
    return make_drive(timestamp_ms=timestamps, **defaults | positions | overrides)


@pytest.mark.parametrize("job_type", JOBS)
def test_restart_after_failed_batch_matches_single_batch_result(
    spark, tmp_path, job_type
):
    first = upload(make_drive_at_minutes([0, 8]), landed_day=10.5)
    second = upload(
        make_drive_at_minutes([4, 8, 30]) + make_drive_at_minutes([1], trip=2),
        landed_day=11.5,
    )
    third = upload(make_drive_at_minutes([2, 31], trip=2), landed_day=11.6)
    input_dir = str(tmp_path / "inbox")
    job = job_type(spark, str(tmp_path / "job"))

    def append_and_run(rows):
        make_df(spark, rows, UPLOAD_SCHEMA).write.mode("append").parquet(input_dir)
        job.start(stream_uploads(spark, input_dir)).awaitTermination()

    append_and_run(first)
    with failing_once("after"), pytest.raises(StreamingQueryException):
        append_and_run(second)
    append_and_run(third)

    single_batch_job = job_type(spark, str(tmp_path / "at-once"))
    single_batch_job.start(stream_uploads(spark, input_dir)).awaitTermination()
    expected = values(single_batch_job.read())
    assert expected
    assert_rows(values(job.read()), expected)


def test_batch_reads_only_parts_containing_its_drives(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    job = DriveDistances(spark, str(tmp_path / "job"))
    batches = [
        make_drive_at_minutes([n]) + make_drive_at_minutes([0, 2], trip=100 + n)
        for n in range(9)
    ]
    batches.append(make_drive_at_minutes([1], trip=101))
    input_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(upload(rows, 11 + batch_id), UPLOAD_SCHEMA),
            input_dir / f"{batch_id}",
        )
        os.utime(input_dir / f"{batch_id}", (batch_id + 1, batch_id + 1))
    read_calls, read_parts = [], job.fixes.read_parts
    monkeypatch.setattr(
        job.fixes, "read_parts", lambda p: read_calls.append(set(p)) or read_parts(p)
    )
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", 1)
    job.start(reader.parquet(str(input_dir)), state_partitions=1).awaitTermination()

    parts = sorted(set().union(*read_calls))
    assert len(parts) == len(batches) and max(map(len, read_calls)) == 1
    assert set().union(*read_calls[-3:]) == {parts[1], parts[-1]}
    expected = [(1, 9, 10), (101, 3, 2)] + [
        (trip, 2, 2) for trip in (100, *range(102, 109))
    ]
    km_per_degree = haversine_m((0, 1), (1, 1)) / 1000
    assert_rows(
        values(job.read(), "trip", "fixes", "distance_km"),
        [(trip, fixes, degrees * km_per_degree) for trip, fixes, degrees in expected],
    )


def test_metadata_file_count_stays_constant_across_batches(spark, tmp_path):
    table = PlainTable(spark, str(tmp_path), "id bigint")
    metadata_counts = set()
    for batch_id in range(30):
        table.append(
            spark.range(0, int(batch_id % 3 == 0), 1, 1), MicroBatch("stream", batch_id)
        )
        metadata_counts.add(
            sum("parquet" not in path.name for path in tmp_path.rglob("*"))
        )
    assert len(metadata_counts) == 1
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == len(list(tmp_path.glob("*.parquet")))
        == 10
    )


def test_late_rows_merge_and_extend_sessions(spark, tmp_path):
    rows = [
        *upload(make_drive_at_minutes([10, 20, 40]), landed_day=10.5),
        *upload(make_drive_at_minutes([15, 5, 34.99]), landed_day=11.5),
        *upload(make_drive_at_minutes([20, 0]), landed_day=13.0),
        *upload(make_drive_at_minutes([30]), landed_day=13.5),
    ]
    sessions_df = replay(
        make_df(spark, rows, UPLOAD_SCHEMA), DrivingSessions(spark, str(tmp_path)), 4
    )
    spans = [
        (start.minute, end.minute, count)
        for _, start, end, count, _ in values(sessions_df)
    ]
    assert spans == [(0, 20, 6), (34, 34, 1), (40, 40, 1)]
    assert values(spark.read.parquet(str(tmp_path / "sessions")), "samples") == [
        (1,),
        (1,),
        (6,),
    ]


def test_deduplication_keeps_first_row_per_key_within_and_across_batches(
    spark, tmp_path
):
    duplicates = make_drive_at_minutes([0] * 50, speed_kmh=[-1] + list(range(1, 50)))
    null_key_rows = make_drive_at_minutes([0, 0], trip=None)
    rows = upload(duplicates + null_key_rows, landed_day=10.5) + upload(
        make_drive_at_minutes([-0.0, 1]), landed_day=90
    )
    deduplicated_df = replay(
        make_df(spark, rows, UPLOAD_SCHEMA), DeduplicatedUploads(spark, str(tmp_path))
    )
    assert values(deduplicated_df, "file_name", "line_no") == [
        ("10.5.csv", 3),
        ("10.5.csv", 52),
        ("10.5.csv", 53),
        ("90.csv", 3),
    ]


def test_lateness_ignores_rows_with_same_arrival_date_across_batches(spark, tmp_path):
    arrivals = {10.5: 5, 11.2: 30, 11.4: 10, 11.6: 4, 12.5: 20}
    rows = [
        row
        for day, minute in arrivals.items()
        for row in upload(make_drive_at_minutes([minute]), day)
    ]
    late_df = replay(
        make_df(spark, rows, UPLOAD_SCHEMA), LateRows(spark, str(tmp_path)), waves=5
    )
    expected = [("11.6.csv", MINUTE_MS), ("12.5.csv", 10 * MINUTE_MS)]
    assert values(late_df, "file_name", "behind_ms") == expected


def test_small_replay_uses_default_parallelism_for_state_partitions(spark, tmp_path):
    uploads_df = make_df(
        spark, upload(make_drive_at_minutes([0, 1]), landed_day=10.5), UPLOAD_SCHEMA
    )
    with settings(spark, {PARTITIONS_SETTING: "2000"}):
        assert replay(uploads_df, LastPositions(spark, str(tmp_path))).count() == 1
        assert shuffle_partitions(spark) == 2000
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_watermark_keeps_row_exactly_72_hours_late(spark, tmp_path):
    rows = upload(
        make_drive_at_minutes([0], day_num=12.999, veh_id=2), 12.999
    ) + upload(make_drive_at_minutes([0]), 13.0)
    windows_df = replay(
        make_df(spark, rows, UPLOAD_SCHEMA), SpeedingWindows(spark, str(tmp_path))
    )
    assert values(windows_df, "veh_id", "samples") == [(1, 1), (1, 1), (2, 1), (2, 1)]
