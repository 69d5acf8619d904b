"""Data quality audits for landing files, uploads, historical data and sensors."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import faults, landing_checks, quality, trips
from sensorlake.sources.tables import read_history, read_landing_lines, read_uploads


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing file to detect schema drift in exporters."""
    return landing_checks.infer_column_types(read_landing_lines(spark, data_dir))


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing file's header with the schema to catch mismatches before ingestion."""
    return landing_checks.header_audit(read_landing_lines(spark, data_dir))


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate earlier ones, whose rows would be ingested twice."""
    return landing_checks.reuploaded_files(read_landing_lines(spark, data_dir))


def upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sample arrival latency, which shows how long late data can still change a report."""
    return quality.upload_lateness(read_uploads(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of uploaded readings from the historical data used to train models."""
    return quality.sensor_drift(
        read_history(spark, data_dir), read_uploads(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, range and spread of each reading column in the history."""
    return quality.column_profile(read_history(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors that each vehicle reports and the powertrain inferred from them."""
    return quality.sensor_coverage(read_history(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's metrics before and after cleaning to reconcile the two sources."""
    return quality.cleaning_impact(read_history(spark, data_dir))


def sample_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples and report where their values conflict."""
    return quality.sample_conflicts(read_history(spark, data_dir))


def map_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between GPS positions and the road network."""
    return quality.map_match_quality(read_history(spark, data_dir))


def shared_trip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip numbers shared by several vehicles, which the trip reports treat as one trip."""
    return trips.shared_trip_numbers(read_history(spark, data_dir))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each drive's sampling interval and dropouts, since fuel estimates assume 1 Hz."""
    return faults.sampling_gaps(read_history(spark, data_dir))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps between GPS fixes, which inflate trip distances."""
    return faults.gps_jumps(read_history(spark, data_dir))


def stuck_speed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of samples in which the speed sensor is stuck and its readings are unreliable."""
    return faults.stuck_speed_runs(read_history(spark, data_dir))


def rolling_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's daily anomaly rate with its previous week to catch failing sensors."""
    return faults.rolling_anomaly_rate(read_history(spark, data_dir))


def fuel_trim_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag engines that run lean or rich for maintenance, by week and cylinder bank."""
    return faults.fuel_trim_faults(read_history(spark, data_dir))
