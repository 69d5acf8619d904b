"""Command-line interface: upload and ingest files, run reports and jobs, and maintain the store."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake import maintenance
from sensorlake.app import report
from sensorlake.operators.paging import Cursor, next_cursor
from sensorlake.plans import discover_jobs
from sensorlake.schema import UPLOAD_SCHEMA
from sensorlake.session import build_session
from sensorlake.sources.fallback import NoDataAvailable
from sensorlake.sources.landing import land_file
from sensorlake.sources.raw_csv import read_raw
from sensorlake.sources.store import SampleStore
from sensorlake.streaming.event_time import DrivingSessions, SpeedingWindows
from sensorlake.streaming.ingest import FILES_PER_BATCH, TRIGGER_INTERVAL, start_ingest
from sensorlake.streaming.live import stream_uploads
from sensorlake.streaming.screening import DeduplicatedUploads, LateRows, RpmAlerts
from sensorlake.streaming.vehicles import (
    DriveDistances,
    LastPositions,
    VehicleSummaries,
)

Action = Callable[[SparkSession, argparse.Namespace], None]

_LIVE_TABLES = {
    "last_positions": LastPositions,
    "vehicle_summaries": VehicleSummaries,
    "drive_distances": DriveDistances,
    "speeding_windows": SpeedingWindows,
    "driving_sessions": DrivingSessions,
    "first_arrivals": DeduplicatedUploads,
    "late_rows": LateRows,
    "rpm_alerts": RpmAlerts,
}

_OPTION_TYPES = {
    "veh_id": int,
    "trip": int,
    "threshold": float,
    "day_min": float,
    "day_max": float,
    "limit": int,
    "after": Cursor.from_token,
}

# Required and optional parameters of each report. The required ones keep the result small enough
# to print; use `run` to produce a report for all vehicles or trips.
_REPORT_OPTIONS = {
    "vehicle_summary": (["veh_id"], []),
    "last_position": (["veh_id"], []),
    "trip_summary": (["trip"], []),
    "trip_timeline": (["trip"], ["limit"]),
    "fleet_summary": ([], ["threshold"]),
    "speeding": ([], ["threshold", "veh_id", "day_min", "day_max", "limit"]),
    "high_rpm": ([], ["threshold", "veh_id", "limit"]),
    "records": ([], ["limit", "after"]),
}


def _await_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload a CSV file to the landing directory."""
    print(land_file(spark, args.file, args.landing))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from the landing directory into the store."""
    trigger_options = {
        "files_per_batch": args.files_per_batch,
        "interval": args.interval,
    }
    _await_query(
        start_ingest(
            spark, args.landing, args.store, args.checkpoint, **trigger_options
        )
    )


def _run_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from a stream of typed uploads."""
    job = _LIVE_TABLES[args.table](spark, args.folder)
    _await_query(
        job.start(
            stream_uploads(spark, args.inbox), args.interval, args.state_partitions
        )
    )


def _learn_rpm_limits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute per-vehicle limits from the store for the RPM alerts live table."""
    RpmAlerts(spark, args.folder).learn_limits(SampleStore(spark, args.store).samples())


def _print_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a report as JSON lines."""
    required, _ = _REPORT_OPTIONS[args.report]
    parameters = {
        name: value for name, value in vars(args).items() if name in _OPTION_TYPES
    }
    rows = report(
        spark, args.report, args.store, args.raw_history, **parameters
    ).collect()
    if required and not rows:
        raise LookupError(f"{required[0]} {parameters[required[0]]} not found")
    for row in rows:
        print(json.dumps(row.asDict()))
    if args.report == "records" and rows:
        cursor = next_cursor(rows, parameters.get("after"))
        print(f"next page: --after={cursor.token()}", file=sys.stderr)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the store from the raw CSV history."""
    dropped = maintenance.dropped_samples_table(spark, args.dropped)
    maintenance.backfill(
        read_raw(spark, args.raw_history), SampleStore(spark, args.store), dropped
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late and corrected uploads from Parquet into the store."""
    uploads = spark.read.schema(UPLOAD_SCHEMA).parquet(args.uploads)
    keyless_table = maintenance.keyless_uploads_table(spark, args.keyless)
    maintenance.merge_uploads(uploads, SampleStore(spark, args.store), keyless_table)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the store and partition it by day."""
    maintenance.compact(SampleStore(spark, args.store))


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that the store no longer uses."""
    for folder in SampleStore(spark, args.store).retired_folders():
        print(folder)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data directory."""
    result = discover_jobs()[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval", default=TRIGGER_INTERVAL, help="time between batches"
    )
    trigger.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="stop when caught up",
    )


def _add_report_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="report")
    for name, (required, optional) in _REPORT_OPTIONS.items():
        report_parser = subparsers.add_parser(name)
        report_parser.add_argument("--store", required=True)
        report_parser.add_argument(
            "--raw-history", help="CSV to read while the store is empty"
        )
        for option in required + optional:
            report_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_OPTION_TYPES[option],
                required=option in required,
                default=argparse.SUPPRESS,
            )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    listing = (
        f"  {name:28}{job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser.epilog = "jobs:\n" + "\n".join(listing)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument("job", choices=discover_jobs(), metavar="job")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Action, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    add_command("upload", _upload, "--landing").add_argument("file")
    ingest_parser = add_command(
        "ingest", _ingest, "--landing", "--store", "--checkpoint"
    )
    ingest_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    _add_trigger_arguments(ingest_parser)
    live_parser = add_command("live", _run_live_table, "--inbox", "--folder")
    live_parser.add_argument("table", choices=_LIVE_TABLES)
    live_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )
    _add_trigger_arguments(live_parser)
    add_command("learn-rpm-limits", _learn_rpm_limits, "--store", "--folder")
    _add_report_parsers(add_command("report", _print_report))
    add_command("backfill", _backfill, "--raw-history", "--store", "--dropped")
    add_command("merge", _merge, "--uploads", "--store", "--keyless")
    add_command("compact", _compact, "--store")
    add_command("retired", _retired, "--store")
    _add_job_arguments(add_command("run", _run_job, "--data"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (ValueError, LookupError, FileNotFoundError, NoDataAvailable) as error:
        print(f"sensorlake: {error}", file=sys.stderr)
        return 1
    return 0
