"""End-to-end CLI tests, from upload to report. All CSV data is synthetic."""

import json
from pathlib import Path

import pytest

from sensorlake import cli
from sensorlake.plans import discover_jobs
from sensorlake.schema import UPLOAD_SCHEMA
from sensorlake.sources.store import SampleStore
from sensorlake.streaming.screening import RpmAlerts
from sensorlake.streaming.vehicles import LastPositions
from tests.support import (
    make_drive,
    make_df,
    make_valid_csv_line,
    upload,
    values,
    write_csv,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that maps bare options like ``--store`` to same-named temp directories."""

    def add_default_path(arg):
        needs_path = arg.startswith("--") and "=" not in arg and arg != "--once"
        return f"{arg}={tmp_path / arg[2:]}" if needs_path else arg

    return lambda command: cli.main([add_default_path(arg) for arg in command.split()])


def test_upload_to_report_end_to_end(run, tmp_path, capsys):
    csv_path = write_csv(
        tmp_path / "day.csv", *[make_valid_csv_line(speed_kmh=90, day_num=3.5)] * 2
    )
    assert run("report fleet_summary --store") == 1
    assert run(f"upload {csv_path} --landing") == 0
    assert run("ingest --once --landing --store --checkpoint") == 0
    assert run("compact --store") == 0
    assert run("report trip_summary --trip=2 --store") == 1
    assert run("report speeding --limit=0 --store") == 1
    assert "trip 2 not found" in capsys.readouterr().err

    assert run("report speeding --day-min=3 --store") == 0
    assert json.loads(capsys.readouterr().out)["speeding_records"] == 1
    assert run("retired --store") == 0
    [retired_path] = capsys.readouterr().out.splitlines()
    assert Path(retired_path).parent == tmp_path / "store" / "_retired"


def test_backfill_then_merge(run, spark, tmp_path):
    lines = [
        make_valid_csv_line(timestamp_ms=0),
        make_valid_csv_line(timestamp_ms=5),
        make_valid_csv_line(speed_kmh=-1),
    ]
    write_csv(tmp_path / "raw-history" / "history.csv", *lines)
    correction = upload(make_drive(speed_kmh=[33.0]), landed_day=1)
    make_df(spark, correction, UPLOAD_SCHEMA).write.parquet(str(tmp_path / "uploads"))
    assert run("backfill --raw-history --store --dropped") == 0
    assert run("merge --uploads --store --keyless") == 0
    stored_df = SampleStore(spark, str(tmp_path / "store")).samples()
    assert values(stored_df, "timestamp_ms", "speed_kmh") == [(0, 33), (5, 10)]


def test_live_table_processes_pending_uploads(run, spark, tmp_path):
    rows = upload(
        make_drive(day_num=1.0, latitude=[1.0, 2.0], longitude=3.0), landed_day=2
    )
    make_df(spark, rows, UPLOAD_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    assert run("live last_positions --once --inbox --folder") == 0
    assert values(
        LastPositions(spark, str(tmp_path / "folder")).read(), "latitude"
    ) == [(2.0,)]


def test_learns_rpm_limits_from_stored_samples(run, spark, tmp_path):
    history = make_drive(
        speed_kmh=30.0, engine_rpm=[1000.0 + step for step in range(100)]
    )
    SampleStore(spark, str(tmp_path / "store")).append(make_df(spark, history))
    assert run("learn-rpm-limits --store --folder") == 0
    assert values(RpmAlerts(spark, str(tmp_path / "folder")).limits.read()) == [
        (1, 1098.0)
    ]


def test_records_report_paginates_with_cursor(run, spark, tmp_path, capsys):
    records = make_drive(timestamp_ms=[0.1, 0.1, 0.1, 7.0], bus_stops="Ñandú")
    SampleStore(spark, str(tmp_path / "store")).append(make_df(spark, records))
    timestamps, cursor_args = [], ""
    for _ in range(len(records) + 1):
        assert run(f"report records --store --limit=1 {cursor_args}") == 0
        page, next_page_hint = capsys.readouterr()
        timestamps += [json.loads(line)["timestamp_ms"] for line in page.splitlines()]
        cursor_args = next_page_hint.removeprefix("next page:")
    assert timestamps == [0.1, 0.1, 0.1, 7.0]


def test_run_command_writes_job_output(run, spark, tmp_path, fleet_dir):
    assert run(f"run fleet_summary --data={fleet_dir} --output") == 0
    assert spark.read.parquet(str(tmp_path / "output")).count() == 1


def test_help_and_docs_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in job_docs
    ] == []
