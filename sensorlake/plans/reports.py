"""Plans for the standard reports, computed over all vehicles and trips in the history."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import events, fleet, paging, trips, vehicles
from sensorlake.schema import DRIVE_KEY
from sensorlake.sources.tables import read_history


def vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position, with its speed and timestamp."""
    return vehicles.vehicle_last_position(read_history(spark, data_dir))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, mean speed and RPM, estimated fuel and anomalies per vehicle."""
    return vehicles.vehicle_summary(read_history(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausibility rule violations per drive to help trace anomalies to a sensor."""
    return vehicles.anomaly_counts(read_history(spark, data_dir))


def estimated_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drive's fuel consumption in litres from air flow."""
    return vehicles.estimated_fuel(read_history(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of dashboard metrics: vehicles, trips, mean speed, fuel and top speeder."""
    return fleet.fleet_summary(read_history(spark, data_dir))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard metrics by vehicle and week, with subtotals for drill-down."""
    return fleet.fleet_rollup(read_history(spark, data_dir))


def top_speeding_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle with the most speeding samples."""
    return events.top_speeding_vehicle(read_history(spark, data_dir))


def speeding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 vehicle trips with the most samples above 80 km/h."""
    return events.speeding_events(read_history(spark, data_dir))


def high_rpm_driving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 vehicle trips with the most samples above 3500 RPM while moving."""
    return events.high_rpm_driving(read_history(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle, timestamps, distance and mean speed of each trip."""
    return trips.trip_summary(read_history(spark, data_dir))


def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by vehicle and trip, so vehicles that share a trip number are kept separate."""
    return trips.trip_summary(read_history(spark, data_dir), by=DRIVE_KEY)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's distance from the previous sample and its cumulative trip distance."""
    return trips.trip_segments(read_history(spark, data_dir))


def trip_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first samples of each trip as parallel series for charting."""
    return trips.trip_timeline(read_history(spark, data_dir))


def trip_timeline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first samples of each trip, one numbered row per sample."""
    return trips.trip_timeline_rows(read_history(spark, data_dir))


def record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the history in a stable order for clients that iterate over all records."""
    return paging.record_pages(read_history(spark, data_dir))
