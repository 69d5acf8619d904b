"""Tests for CSV ingestion, from landing to reports. All data, valid or malformed, is synthetic."""

import gzip
import logging
import os
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake import SensorLake
from sensorlake.schema import LINE_SCHEMA
from sensorlake.session import shared_folder
from sensorlake.sources.fallback import NoDataAvailable
from sensorlake.sources.landing import land_lines
from sensorlake.sources.raw_csv import read_raw, write_raw
from sensorlake.sources.store import SampleStore
from sensorlake.streaming.ingest import ingest_backlog
from tests.support import (
    HEADER,
    make_drive,
    failing_midway,
    failing_once,
    make_line_rows,
    make_df,
    count_rows_read,
    settings,
    make_valid_csv_line,
    values,
    write_csv,
)


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "store", "checkpoint")]


def read_stored_rows(spark, folders, *columns):
    return values(SampleStore(spark, folders[1]).read(), *columns)


def test_casts_each_field_independently(spark, tmp_path, folders):
    id_cases = {
        "7.0": 7,
        "7.5": None,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
    }
    double_cases = {
        " +4.2E1 ": 42,
        ".5": 0.5,
        "12f": None,
        '"12,5"': None,
        "1e999": None,
    }
    lines = [
        make_valid_csv_line(day_num="#", trip=i, veh_id=raw_id, latitude=raw_lat)
        for i, (raw_id, raw_lat) in enumerate(zip(id_cases, double_cases))
    ]
    write_csv(
        tmp_path / "landing" / "a b+c%.csv", *lines, "," * 30_000, line_end="\r\n"
    )
    ingest_backlog(spark, *folders)
    expected = enumerate(zip(id_cases.values(), double_cases.values()))
    assert read_stored_rows(
        spark, folders, "trip", "veh_id", "latitude", "focus_points", "file_name"
    ) == [
        (trip, veh_id, latitude, None, "a b+c%.csv")
        for trip, (veh_id, latitude) in expected
    ]


def test_logs_batches_and_writes_no_file_for_empty_batch(
    spark, tmp_path, folders, caplog
):
    write_csv(
        tmp_path / "landing" / "a.csv", make_valid_csv_line(), make_valid_csv_line()
    )
    write_csv(tmp_path / "landing" / "b.csv", make_valid_csv_line(speed_kmh=-1))
    with caplog.at_level(logging.INFO, "sensorlake"):
        ingest_backlog(spark, *folders, files_per_batch=1)
    assert sorted(re.findall(r"added (\d+) rows", caplog.text)) == ["0", "2"]
    assert len(list((tmp_path / "store").rglob("*.parquet"))) == 1
    assert spark.read.parquet(folders[1]).count() == 2


@pytest.mark.parametrize("when", ["before", "midway", "after"])
def test_ingests_exactly_once_after_publish_failure(spark, tmp_path, folders, when):
    write_csv(tmp_path / "landing" / "a.csv", make_valid_csv_line(trip=1))
    failure = failing_midway(1) if when == "midway" else failing_once(when)
    with failure, pytest.raises(StreamingQueryException):
        ingest_backlog(spark, *folders)
    write_csv(tmp_path / "landing" / "b.csv", make_valid_csv_line(trip=2))
    ingest_backlog(spark, *folders)
    assert read_stored_rows(spark, folders, "trip") == [(1,), (2,)]


def test_ingests_file_with_old_modification_time(spark, tmp_path, folders):
    write_csv(tmp_path / "landing" / "new.csv", make_valid_csv_line(trip=1))
    ingest_backlog(spark, *folders)
    os.utime(
        write_csv(tmp_path / "landing" / "old.csv", make_valid_csv_line(trip=2)),
        (1e9, 1e9),
    )
    ingest_backlog(spark, *folders)
    assert read_stored_rows(spark, folders, "trip") == [(1,), (2,)]


def test_two_streams_can_write_to_same_store_sequentially(spark, tmp_path, folders):
    for trip, depot in enumerate(("north", "south")):
        write_csv(tmp_path / depot / "a.csv", make_valid_csv_line(trip=trip))
        ingest_backlog(
            spark, str(tmp_path / depot), folders[1], f"{folders[2]}-{depot}"
        )
    assert read_stored_rows(spark, folders, "trip") == [(0,), (1,)]


def test_landing_splits_large_upload_and_is_idempotent(
    spark, tmp_path, folders, either_plan
):
    lines = make_line_rows(
        {
            "big*.csv": [""] * 5
            + [HEADER]
            + [make_valid_csv_line(trip=i) for i in range(12)]
        }
    )
    land_lines(make_df(spark, lines, LINE_SCHEMA), folders[0], lines_per_file=4)
    part_files = set(tmp_path.rglob("part-*"))
    land_lines(make_df(spark, lines, LINE_SCHEMA), folders[0])
    assert set(tmp_path.rglob("part-*")) == part_files
    assert [path.read_text().splitlines()[0] for path in part_files] == [HEADER] * 4

    ingest_backlog(spark, *folders)
    expected = [("big*.csv", trip) for trip in range(12)]
    assert read_stored_rows(spark, folders, "file_name", "trip") == expected
    assert values(read_raw(spark, folders[0]), "file_name", "trip") == expected


def test_raw_csv_round_trip_with_input_splits(spark, tmp_path):
    texts = [' a, "b" ', "back\\slash", "Ñandú", '"', None] * 100
    samples_df = make_df(
        spark, make_drive(2**62 + 1, intersection=texts, gradient=1 / 3, latitude=-1e-7)
    )
    write_raw(samples_df, str(tmp_path / "raw"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        loaded_df = read_raw(spark, str(tmp_path / "raw")).drop("file_name")
        assert (loaded_df.dtypes, values(loaded_df)) == (
            samples_df.dtypes,
            values(samples_df),
        )


def test_reads_header_of_large_file_without_full_scan(spark, tmp_path):
    path = write_csv(
        tmp_path / "raw.csv", *(make_valid_csv_line(trip=trip) for trip in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert count_rows_read(spark, lambda: read_raw(spark, path)) < 10
        assert values(read_raw(spark, path), "trip") == [
            (trip,) for trip in range(2000)
        ]


@pytest.mark.parametrize(
    "packing", [{"openCostInBytes": "0"}, {"maxPartitionNum": "2"}]
)
def test_maps_columns_by_per_file_header_for_any_file_size(spark, tmp_path, packing):
    csv_body = b"7,1\n,1\n" * 400
    files = {
        "long.csv": b"Trip,VehId\n" + csv_body,
        "swapped.csv": b"VehId,Trip\n" + csv_body,
        "late_header.csv": b"\xef\xbb\xbf\r\n  \r\nTrip,VehId,\xff\r\n" + csv_body,
        "packed.csv.gz": gzip.compress(b"Trip,VehId\n" + csv_body, compresslevel=0),
        "one_block.csv": b"Trip,VehId\n8,2".ljust(1024, b"\n"),
        "short.csv": b"Trip,VehId\n9,3\nTrip,VehId\n9,3",
        "blank.csv": b"\n" * 2000,
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    options = packing | {"maxPartitionBytes": "1k"}
    with settings(
        spark, {f"spark.sql.files.{name}": value for name, value in options.items()}
    ):
        row_counts = Counter(values(read_raw(spark, str(tmp_path)), "veh_id", "trip"))
    large_file_counts = {(1, 7): 1200, (1, None): 1200, (7, 1): 400, (None, 1): 400}
    assert row_counts == large_file_counts | {(2, 8): 1, (3, 9): 2}


def test_reports_fall_back_to_raw_history_until_store_has_data(
    spark, tmp_path, folders
):
    with SensorLake(spark, *folders, raw_history=str(tmp_path / "history.csv")) as lake:
        query = lake.start(interval="200 milliseconds")
        with pytest.raises(NoDataAvailable, match="No data available"):
            lake.report("fleet_summary")
        write_csv(
            tmp_path / "history.csv",
            make_valid_csv_line(veh_id=99, energy_consumption=""),
        )
        assert values(lake.report("vehicle_summary"), "veh_id") == [(99,)]
        for veh_id in (1, 2):
            landed_path = lake.upload(
                write_csv(
                    tmp_path / f"{veh_id}.csv", make_valid_csv_line(veh_id=veh_id)
                )
            )
            assert re.search(rf"/\d{{8}}_\d{{6}}_{veh_id}\.csv$", landed_path)
            lake.catch_up()
            assert values(lake.report("fleet_summary"), "total_vehicles") == [(veh_id,)]
        assert lake.report("vehicle_summary", veh_id=99).isEmpty()
    assert not query.isActive


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
