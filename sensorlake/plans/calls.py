"""Batch validation and evaluation of logged report requests, avoiding one query per request."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import requests, threshold_requests
from sensorlake.sources.tables import read_history, read_requests


def _read_requests_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, data_dir), read_history(spark, data_dir)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and check whether the requested vehicle or trip exists."""
    return requests.request_outcomes(*_read_requests_and_history(spark, data_dir))


def vehicle_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for each vehicle-summary request."""
    return requests.vehicle_summary_requests(
        *_read_requests_and_history(spark, data_dir)
    )


def last_position_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position for each last-position request."""
    return requests.last_position_requests(*_read_requests_and_history(spark, data_dir))


def trip_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for each trip-summary request."""
    return requests.trip_summary_requests(*_read_requests_and_history(spark, data_dir))


def timeline_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples for each timeline request, up to its row limit."""
    return requests.timeline_requests(*_read_requests_and_history(spark, data_dir))


def speeding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each speeding request using its threshold, vehicle, day range and row limit."""
    return threshold_requests.speeding_requests(
        *_read_requests_and_history(spark, data_dir)
    )


def high_rpm_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each high-RPM request using its threshold, vehicle and row limit."""
    return threshold_requests.high_rpm_requests(
        *_read_requests_and_history(spark, data_dir)
    )


def top_speeding_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top speeding vehicle for each threshold used in dashboard requests."""
    return threshold_requests.top_speeding_by_threshold(
        *_read_requests_and_history(spark, data_dir)
    )
