"""Tests that published tables and maintenance jobs are crash-safe, idempotent and incremental."""

import math
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensorlake import maintenance
from sensorlake.operators.cleaning import normalize_column_names
from sensorlake.schema import LINE_SCHEMA, SAMPLE_COLUMNS, UPLOAD_SCHEMA
from sensorlake.sources.fallback import choose_source
from sensorlake.sources.published import KeyedTable
from sensorlake.sources.store import SampleStore
from tests.support import (
    HEADER,
    InjectedFailure,
    make_csv_line,
    make_drive,
    failing_midway,
    failing_once,
    make_line_rows,
    make_df,
    count_rows_read,
    make_valid_csv_line,
    upload,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    return SampleStore(spark, str(tmp_path / "store"))


def list_parquet_files(table, folder):
    return sorted(Path(table.root.path, folder).glob("*.parquet"))


@contextmanager
def unreadable(store, *days):
    """Temporarily corrupt the files in the given day partitions so any job that reads them fails."""
    contents = {
        file: file.read_bytes()
        for day in days
        for file in list_parquet_files(store, f"day={day}")
    }
    assert len(contents) >= len(days)
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def read_raw_parquet(store):
    return values(store.spark.read.parquet(store.root.path), *SAMPLE_COLUMNS)


def merge_rows(store, rows, landed_day):
    keyless_table = maintenance.keyless_uploads_table(
        store.spark, f"{store.root.path}-keyless"
    )
    uploads_df = make_df(store.spark, upload(rows, landed_day), UPLOAD_SCHEMA)
    maintenance.merge_uploads(uploads_df, store, keyless_table)


def test_upsert_keeps_latest_rows_within_bucket_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, turn int", ["id"], buckets=2)
    for version in range(4):
        table.upsert(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS turn")
        )
        assert len(table.root.visible_names()) <= 2
        assert values(table.read()) == [
            (key, min(key, version)) for key in range(version + 2)
        ]


def test_raw_parquet_read_returns_one_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, turn int", ["id"])
    for rows in ([(None, 0), (1, 0), (2, 0)], [], [(None, 1), (2, 1), (3, 1), (3, 1)]):
        table.upsert(spark.createDataFrame(rows, "id int, turn int"))
    raw_rows = values(spark.read.parquet(str(tmp_path)), "id", "turn")
    assert raw_rows == values(table.read()) == [(None, 1), (1, 0), (2, 1), (3, 1)]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, turn int", ["id"])
    table.replace(spark.range(200).selectExpr("id", "0 AS turn"))
    files_before = set(tmp_path.glob("bucket=*/*.parquet"))
    table.upsert(spark.sql("SELECT 7 AS id, 1 AS turn"))
    table.upsert(spark.sql("SELECT 8 AS id, 1 AS turn").limit(0))
    files_after = set(tmp_path.glob("bucket=*/*.parquet"))
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (16, 1, 1)
    assert values(table.read()) == [(key, int(key == 7)) for key in range(200)]

    rebucketed_table = KeyedTable(
        spark, str(tmp_path), table.schema, ["id"], buckets=20
    )
    with pytest.raises(ValueError, match="20 buckets"):
        rebucketed_table.upsert(table.read())
    rebucketed_table.replace(table.read())
    assert values(rebucketed_table.read()) == [
        (key, int(key == 7)) for key in range(200)
    ]


def test_raw_parquet_read_matches_store_after_each_write(spark, store):
    samples_df = make_df(spark, make_drive(day_num=[1.5, 2.5, None], speed_kmh=10))
    operations = [
        lambda: store.append(samples_df),
        lambda: store.append(samples_df),
        lambda: maintenance.compact(store),
        lambda: merge_rows(
            store, make_drive(day_num=[7.5, 7.5], timestamp_ms=[0, 9]), 8
        ),
        lambda: store.replace(samples_df),
    ]
    for operation, expected_count in zip(operations, (3, 6, 3, 4, 3)):
        operation()
        raw_rows = read_raw_parquet(store)
        assert (len(raw_rows), raw_rows) == (expected_count, values(store.samples()))


def test_store_supports_plain_parquet_directory(spark, store):
    external_df = spark.range(3).selectExpr(
        "7D AS VehId", "50D AS speed_kmh", "id + 0.5D AS DayNum"
    )
    external_df.limit(0).write.parquet(store.root.path)
    assert store.is_empty()
    external_df.write.mode("append").parquet(store.root.path)
    assert choose_source(spark, store.root.path) == "store"
    assert values(store.samples(1, 2), "veh_id", "day_num") == [(7, 1.5)]

    store.append(make_df(spark, make_drive(day_num=[9.5])))
    assert [row[:2] for row in read_raw_parquet(store)] == [
        (0.5, 7),
        (1.5, 7),
        (2.5, 7),
        (9.5, 1),
    ]


def test_emptiness_check_reads_only_one_partition(spark, store):
    store.append(make_df(spark, make_drive(day_num=list(range(12)))))
    assert count_rows_read(spark, lambda: choose_source(spark, store.root.path)) == 1


@pytest.mark.parametrize("day_num", [0.5, 5.5, None])
def test_emptiness_check_ignores_empty_partitions(spark, store, day_num):
    for day in range(6):
        (store.root / f"day={day}").make_folder()
    assert store.is_empty()
    store.append(make_df(spark, [{"day_num": day_num}]))
    assert not store.is_empty()


def test_store_supports_streaming_file_sink_directory(spark, store, tmp_path):
    ids_df = spark.sql("SELECT explode(array(7D, 7.5D, double('NaN'))) AS VehId")
    ids_df.write.parquet(str(tmp_path / "source"))
    writer = (
        spark.readStream.schema(ids_df.schema)
        .parquet(str(tmp_path / "source"))
        .writeStream
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress")).trigger(
        availableNow=True
    )
    writer.start(store.root.path).awaitTermination()
    assert values(store.samples(), "veh_id") == [(None,), (None,), (7,)]
    maintenance.compact(store)
    assert [row[1] for row in read_raw_parquet(store)] == [None, 7]


@pytest.mark.parametrize("renames_done", [0, 1, 4])
def test_next_read_completes_interrupted_rewrite(spark, store, renames_done):
    samples_df = make_df(spark, make_drive(day_num=[1.5, 2.5]))
    store.append(samples_df.union(samples_df))
    with failing_midway(renames_done), pytest.raises(InjectedFailure):
        maintenance.compact(store)
    assert values(store.samples()) == values(samples_df) == read_raw_parquet(store)


@pytest.mark.parametrize("write", [SampleStore.append, SampleStore.replace])
def test_write_conforms_external_rows_to_store_schema(spark, store, write):
    external_df = spark.sql(
        "SELECT 'x' AS note, 7.0D AS VehId, 50 AS speed_kmh, 1.5D AS DayNum"
    )
    write(store, normalize_column_names(external_df))
    assert values(store.samples(), "veh_id", "speed_kmh", "trip") == [(7, 50.0, None)]


def test_rewrite_preserves_concurrent_append(spark, store):
    store.append(make_df(spark, make_drive(day_num=[1.0])))

    def append_concurrently(df):
        store.append(make_df(spark, make_drive(day_num=[2.0])))
        return df

    store.rewrite(append_concurrently)
    assert values(store.samples(), "day_num") == [(1.0,), (2.0,)]


def test_rewrite_fails_on_conflicting_concurrent_rewrite(spark, store):
    store.append(make_df(spark, make_drive(day_num=[1.0])))

    def compact_concurrently(df):
        maintenance.compact(store)
        return df

    with pytest.raises(RuntimeError, match="another job"):
        store.rewrite(compact_concurrently)
    assert store.samples().count() == 1


def test_compaction_deduplicates_and_supports_partition_pruning(spark, store):
    samples_df = make_df(
        spark, make_drive(day_num=[1.5, 2.0, 2.5, 3.0, 3.5, 4.0, None, 1e12])
    )
    store.append(samples_df)
    store.append(samples_df)
    with failing_once("before"), pytest.raises(InjectedFailure):
        maintenance.compact(store)
    assert store.samples().count() == 16

    maintenance.compact(store)
    assert values(store.samples()) == values(samples_df)
    with unreadable(store, 1, 4, "__HIVE_DEFAULT_PARTITION__"):
        assert values(store.samples(2, 3), "day_num") == [(2.0,), (2.5,), (3.0,)]
    assert values(store.samples(day_min=5), "day_num") == [(1e12,)]


def test_compaction_reads_only_partitions_with_new_rows(spark, store):
    store.replace(make_df(spark, make_drive(day_num=[1.5, 2.5])))
    with unreadable(store, 1, 2):
        maintenance.compact(store)

    store.append(make_df(spark, make_drive(day_num=[1.5])))
    with unreadable(store, 2):
        maintenance.compact(store)
    assert store.samples().count() == 2


def test_retired_folders_contain_only_superseded_files(spark, store):
    store.replace(make_df(spark, make_drive(day_num=[1.5, 2.5])))
    store.append(make_df(spark, make_drive(day_num=[1.7])))
    assert store.retired_folders() == []
    maintenance.compact(store)
    assert values(spark.read.parquet(*store.retired_folders()), "day_num") == [
        (1.5,),
        (1.7,),
    ]
    assert not any("_retired" in file for file in store.samples().inputFiles())


def test_day_partition_is_sorted_by_vehicle_and_trip(spark, store):
    rows = [
        {"veh_id": v, "trip": t, "day_num": 1.5} for t in (3, 1, 2) for v in (9, 2, 5)
    ]
    store.replace(make_df(spark, rows))
    [file] = store.samples().inputFiles()
    keys = [(row["veh_id"], row["trip"]) for row in pq.read_table(file).to_pylist()]
    assert keys == sorted(keys)


def test_merge_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, store, tmp_path
):
    history_rows = make_drive(
        day_num=[1.5, 1.5, 2.5, 3.5], timestamp_ms=[0, 0, 1, None], speed_kmh=10
    )
    store.replace(make_df(spark, history_rows))
    rows_before = values(store.read())
    unaffected_files = list_parquet_files(store, "day=2")
    keyless_table = maintenance.keyless_uploads_table(spark, str(tmp_path / "keyless"))
    uploads_df = make_df(
        spark,
        upload(
            make_drive(day_num=[7.5, 8.5, 9.5], timestamp_ms=[0, 5, None]),
            landed_day=11,
        )
        + upload(make_drive(day_num=[6.5], speed_kmh=20), landed_day=10),
        UPLOAD_SCHEMA,
    )
    with failing_once("before", SampleStore), pytest.raises(InjectedFailure):
        maintenance.merge_uploads(uploads_df, store, keyless_table)
    assert values(store.read()) == rows_before

    for expected_action in ("inserted", "replaced"):
        maintenance.merge_uploads(uploads_df, store, keyless_table)
        assert values(store.read(), "day_num", "speed_kmh", "action") == [
            (2.5, 10, None),
            (3.5, 10, None),
            (7.5, None, "replaced"),
            (8.5, None, expected_action),
        ]
    assert values(keyless_table.read(), "day_num") == [(9.5,)]
    assert list_parquet_files(store, "day=2") == unaffected_files


def test_merge_keeps_latest_upload_regardless_of_merge_order(spark, tmp_path):
    speed_by_day, results = {121: 20, 122: 30}, []
    for landed_days in ((121, 122), (122, 121)):
        store = SampleStore(spark, str(tmp_path / str(landed_days[0])))
        store.replace(
            make_df(
                spark,
                make_drive(day_num=[1.5], speed_kmh=10) + make_drive(2, day_num=[5.5]),
            )
        )
        for landed_day in landed_days:
            corrected_rows = make_drive(
                day_num=[landed_day - 0.5], speed_kmh=speed_by_day[landed_day]
            )
            with unreadable(store, 5):
                merge_rows(store, corrected_rows, landed_day)
            if landed_day == landed_days[0]:
                store.append(make_df(spark, corrected_rows))
                maintenance.compact(store)
        results.append(values(store.samples(), "veh_id", "day_num", "speed_kmh"))
    assert results == [[(1, 121.5, 30), (2, 5.5, None)]] * 2


def test_merge_scans_uploads_once(spark, store, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    uploads_df = make_df(
        spark,
        upload(make_drive(timestamp_ms=[0, 1, None], day_num=1.5), 2),
        UPLOAD_SCHEMA,
    )
    keyless_table = maintenance.keyless_uploads_table(spark, str(tmp_path / "keyless"))
    maintenance.merge_uploads(
        uploads_df.mapInArrow(count_rows, UPLOAD_SCHEMA), store, keyless_table
    )
    assert (rows_read.value, store.read().count(), keyless_table.read().count()) == (
        3,
        2,
        1,
    )


def test_merge_does_not_reindex_drives_in_sorted_files(spark, store):
    store.replace(
        make_df(spark, make_drive(1, day_num=[1.5]) + make_drive(2, day_num=[1.5]))
    )
    merge_rows(store, make_drive(3, day_num=[1.5]), 2)
    drive_index_df = spark.read.parquet(f"{store.root.path}/_records/drive_days")
    assert values(drive_index_df) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]


@pytest.mark.parametrize("day_num", [1.5, None])
def test_merge_indexes_every_drive_in_rewritten_partition(spark, store, day_num):
    store.replace(make_df(spark, make_drive(1, day_num=[day_num])))
    store.append(make_df(spark, make_drive(2, day_num=[day_num])))
    merge_rows(store, make_drive(3, day_num=[day_num]), 2)
    assert not store.unsorted_days()
    drive_dfs = [
        make_df(spark, make_drive(veh_id, day_num=[7.5])) for veh_id in (1, 2, 3, 4)
    ]
    assert [store.read_around(drive_df).count() for drive_df in drive_dfs] == [
        3,
        3,
        3,
        0,
    ]


def test_merge_keeps_unmatched_duplicates_and_quarantines_keyless_rows(
    spark, store, either_plan
):
    history_rows = make_drive(
        timestamp_ms=[0, 0, 1, 1, None], day_num=[1.5, None, 1.5, 1.5, 1.5]
    )
    store.replace(make_df(spark, history_rows))
    keyless_table = maintenance.keyless_uploads_table(
        spark, f"{store.root.path}-keyless"
    )
    rows = make_drive(
        timestamp_ms=[0, 0, None, None, math.nan],
        speed_kmh=[1, 2, 3, 4, 5],
        day_num=2.5,
    )
    upload_rows = upload(rows + make_drive(None, step_ms=0, speed_kmh=[6, 6]), 3)
    maintenance.merge_uploads(
        make_df(spark, upload_rows * 2, UPLOAD_SCHEMA), store, keyless_table
    )
    assert values(store.read(), "timestamp_ms", "speed_kmh", "action") == [
        (None, None, None),
        (0, 2, "replaced"),
        (1, None, None),
        (1, None, None),
    ]
    assert values(keyless_table.read(), "speed_kmh") == [(3,), (4,), (5,), (6,), (6,)]


def test_backfill_is_idempotent(spark, store, tmp_path):
    history_df = make_df(
        spark,
        make_drive(speed_kmh=[1, None, -1, 1], energy_consumption=[1, 1, 1, None]),
    )
    dropped_table = maintenance.dropped_samples_table(spark, str(tmp_path / "dropped"))
    for _ in range(2):
        maintenance.backfill(history_df, store, dropped_table)
    assert values(store.samples(), "timestamp_ms") == [(0,)]
    assert values(dropped_table.read(), "outcome") == [
        ("negative_speed",),
        ("no_energy",),
        ("no_speed",),
    ]


def test_load_stores_or_quarantines_every_data_line(spark, store, tmp_path):
    # Synthetic lines: one valid, and a copy with a malformed vehicle ID.
    veh_ids = ("3.0", "3.5")
    lines = [
        make_csv_line(veh_id=veh_id, speed_kmh=5, energy_consumption=0)
        for veh_id in veh_ids
    ]
    quarantine = maintenance.quarantine_table(spark, str(tmp_path / "quarantine"))
    lines_df = make_df(spark, make_line_rows({"a.csv": [HEADER, *lines]}), LINE_SCHEMA)
    for _ in range(2):
        maintenance.load_with_quarantine(lines_df, store, quarantine)
    assert values(store.read(), "file_name", "veh_id", "speed_kmh") == [
        ("a.csv", 3, 5.0)
    ]
    assert values(quarantine.read()) == [("a.csv", 3, "bad_id", lines[1])]


def test_reload_after_partial_load_or_compaction_adds_no_duplicates(
    spark, store, tmp_path
):
    files = {
        "a.csv": [HEADER, *(make_valid_csv_line(timestamp_ms=ts) for ts in range(5))]
    }
    lines_df = make_df(spark, make_line_rows(files), LINE_SCHEMA)
    quarantine = maintenance.quarantine_table(spark, str(tmp_path / "quarantine"))
    maintenance.load_with_quarantine(lines_df.where("line_no <= 3"), store, quarantine)
    for _ in range(2):
        maintenance.load_with_quarantine(lines_df, store, quarantine)
        assert values(store.samples(), "timestamp_ms") == [(ts,) for ts in range(5)]
        maintenance.compact(store)
