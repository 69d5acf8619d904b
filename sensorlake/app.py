"""Application facade for ingesting files from a landing directory and running reports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import events, fleet, paging, trips, vehicles
from sensorlake.sources.fallback import read_samples
from sensorlake.sources.landing import land_file
from sensorlake.streaming.ingest import (
    FILES_PER_BATCH,
    TRIGGER_INTERVAL,
    ingest_backlog,
    start_ingest,
)

REPORTS = {
    "vehicle_summary": vehicles.vehicle_summary,
    "last_position": vehicles.vehicle_last_position,
    "trip_summary": trips.trip_summary,
    "trip_timeline": trips.trip_timeline,
    "fleet_summary": fleet.fleet_summary,
    "speeding": events.speeding_events,
    "high_rpm": events.high_rpm_driving,
    "records": paging.records_page,
}


def report(
    spark: SparkSession,
    name: str,
    store: str,
    raw_history: str | None = None,
    **parameters: Any,
) -> DataFrame:
    """Run one of ``REPORTS`` on the samples committed so far; an unknown id returns no rows."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    day_range = parameters.get("day_min"), parameters.get("day_max")
    return REPORTS[name](
        read_samples(spark, store, raw_history, *day_range), **parameters
    )


class SensorLake:
    """Ingests files from a landing directory into a store and runs reports on it.

    While the store is empty, reports fall back to ``raw_history`` if it is set. When used as a
    context manager, it stops ingestion on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: str,
        checkpoint: str,
        raw_history: str | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.store = store
        self.checkpoint = checkpoint
        self.raw_history = raw_history
        self._ingest: StreamingQuery | None = None

    def __enter__(self) -> SensorLake:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def upload(self, local_csv: str) -> str:
        """Upload a local CSV file to the landing directory and return the destination path."""
        return land_file(self.spark, local_csv, self.landing)

    def start(
        self,
        files_per_batch: int | None = FILES_PER_BATCH,
        interval: str = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start the ingestion query, which runs in the background until ``stop`` is called."""
        self._ingest = start_ingest(
            self.spark,
            self.landing,
            self.store,
            self.checkpoint,
            files_per_batch=files_per_batch,
            interval=interval,
        )
        return self._ingest

    @property
    def is_ingesting(self) -> bool:
        """Whether the ingestion query is active."""
        return self._ingest is not None and self._ingest.isActive

    def catch_up(self) -> None:
        """Block until all files currently in the landing directory have been ingested."""
        if self.is_ingesting:
            self._ingest.processAllAvailable()
        else:
            ingest_backlog(self.spark, self.landing, self.store, self.checkpoint)

    def stop(self) -> None:
        """Stop the ingestion query; an incomplete micro-batch is reprocessed on restart."""
        if self._ingest is not None:
            self._ingest.stop()
            self._ingest = None

    def samples(self) -> DataFrame:
        """Return all samples committed before this call."""
        return read_samples(self.spark, self.store, self.raw_history)

    def report(self, name: str, **parameters: Any) -> DataFrame:
        """Run one of ``REPORTS`` on all samples committed before this call."""
        return report(self.spark, name, self.store, self.raw_history, **parameters)
