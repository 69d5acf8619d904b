"""Plans for driving behaviour, fuel consumption and battery energy analysis."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import behaviour, energy, events, fleet, sketches
from sensorlake.session import unique_work_folder
from sensorlake.sources.published import KeyedTable
from sensorlake.sources.tables import read_history


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive speeding samples into episodes so each violation is counted once."""
    return behaviour.speeding_episodes(read_history(spark, data_dir))


def sustained_high_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives that stay at high RPM for longer than a gear change."""
    return behaviour.sustained_high_rpm(read_history(spark, data_dir))


def posted_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect speeding against each road's posted limit instead of a global threshold."""
    return behaviour.posted_limit_violations(read_history(spark, data_dir))


def harsh_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking and acceleration from consecutive speed readings."""
    return behaviour.harsh_events(read_history(spark, data_dir))


def idling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long idling episodes and the fuel consumed during each."""
    return behaviour.idling_episodes(read_history(spark, data_dir))


def timeline_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each drive's speed to one-second intervals for tools that need a fixed rate."""
    return behaviour.timeline_resample(read_history(spark, data_dir))


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicles by their speeding and high-RPM rates."""
    return fleet.vehicle_scorecard(read_history(spark, data_dir))


def daily_top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three speeding vehicles per day and their share of that day's speeding."""
    return events.daily_top_speeders(read_history(spark, data_dir))


def approx_vehicle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed and RPM percentiles for threshold tuning."""
    return sketches.approx_vehicle_percentiles(read_history(spark, data_dir))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches, then use them to estimate distinct vehicles and trips per period."""
    daily_sketches = sketches.daily_fleet_sketches(read_history(spark, data_dir))
    table = KeyedTable(
        spark,
        unique_work_folder(spark, "daily-sketches"),
        daily_sketches.schema,
        ["day_no"],
    )
    table.upsert(daily_sketches)
    return sketches.approx_fleet_counts(table.read())


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute litres per 100 km for each drive so drives of different lengths are comparable."""
    return energy.fuel_economy(read_history(spark, data_dir))


def measured_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-second fuel estimate with time-weighted and reported fuel to show its error."""
    return energy.measured_fuel(read_history(spark, data_dir))


def battery_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battery energy consumed and regenerated per drive."""
    return energy.battery_energy(read_history(spark, data_dir))


def charging_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer charging stops between drives, which the loggers do not record."""
    return energy.charging_stops(read_history(spark, data_dir))


def climate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cooling and heating power by outside temperature."""
    return energy.climate_load(read_history(spark, data_dir))


def energy_by_speed_and_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy use by powertrain, speed and slope to identify inefficient conditions."""
    return energy.energy_by_speed_and_slope(read_history(spark, data_dir))
