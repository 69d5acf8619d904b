"""Plans that build the streaming tables by replaying the archived uploads."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import unique_work_folder
from sensorlake.sources.tables import read_history, read_uploads
from sensorlake.streaming.event_time import DrivingSessions, SpeedingWindows
from sensorlake.streaming.replay import replay
from sensorlake.streaming.screening import DeduplicatedUploads, LateRows, RpmAlerts
from sensorlake.streaming.vehicles import (
    DriveDistances,
    LastPositions,
    VehicleSummaries,
)


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position, regardless of arrival order."""
    job = LastPositions(spark, unique_work_folder(spark, "last-positions"))
    return replay(read_uploads(spark, data_dir), job)


def stream_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle summary of the cleaned uploads, updated on each micro-batch."""
    job = VehicleSummaries(spark, unique_work_folder(spark, "vehicle-summaries"))
    return replay(read_uploads(spark, data_dir), job)


def stream_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive's distance, corrected for late-arriving GPS fixes."""
    job = DriveDistances(spark, unique_work_folder(spark, "drive-distances"))
    return replay(read_uploads(spark, data_dir), job)


def stream_speeding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows in which a vehicle was speeding."""
    job = SpeedingWindows(spark, unique_work_folder(spark, "speeding-windows"))
    return replay(read_uploads(spark, data_dir), job)


def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's samples by inactivity gap instead of trip number."""
    job = DrivingSessions(spark, unique_work_folder(spark, "driving-sessions"))
    return replay(read_uploads(spark, data_dir), job)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that arrived after newer data for the same vehicle."""
    job = LateRows(spark, unique_work_folder(spark, "late-rows"))
    return replay(read_uploads(spark, data_dir), job)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the uploads, keeping the first arrival of each sample."""
    job = DeduplicatedUploads(spark, unique_work_folder(spark, "first-arrivals"))
    return replay(read_uploads(spark, data_dir), job).select(
        "file_name",
        "line_no",
        "veh_id",
        "trip",
        "timestamp_ms",
        "speed_kmh",
        "energy_consumption",
    )


def stream_rpm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded samples with unusually high RPM relative to the vehicle's history."""
    job = RpmAlerts(spark, unique_work_folder(spark, "rpm-alerts"))
    job.learn_limits(read_history(spark, data_dir))
    return replay(read_uploads(spark, data_dir), job)
