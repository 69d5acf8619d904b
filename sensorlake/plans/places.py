"""Plans for geospatial analysis of maps, routes and the road network."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import (
    encounters,
    hotspots,
    maps,
    network,
    similarity,
    simplify,
    sketches,
)
from sensorlake.sources.tables import read_history


def road_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and 85th-percentile speed per grid cell for comparison with speed limits."""
    return maps.road_speed_grid(read_history(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drive counts and durations per origin-destination pair."""
    return maps.origin_destination_flows(read_history(spark, data_dir))


def daily_position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily snapshot of each vehicle's last known position."""
    return maps.daily_position_snapshots(read_history(spark, data_dir))


def map_feature_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize slowdowns and stops at intersections, bus stops and other road features."""
    return maps.map_feature_speeds(read_history(spark, data_dir))


def approx_speeding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that account for a significant share of all speeding."""
    return sketches.speeding_hotspots(read_history(spark, data_dir))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives of different vehicles that were at the same location at the same time."""
    return encounters.vehicle_encounters(read_history(spark, data_dir))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas where vehicles often stop, such as depots and congested roads."""
    return hotspots.stop_hotspots(read_history(spark, data_dir))


def road_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each grid cell in the traffic network."""
    return network.road_cell_rank(read_history(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all locations reachable within ten minutes of the busiest origin."""
    return network.travel_time_reach(read_history(spark, data_dir))


def route_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each drive's GPS track for display."""
    return simplify.route_simplify(read_history(spark, data_dir))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each drive to another vehicle's drive with a near-identical route."""
    return similarity.similar_routes(read_history(spark, data_dir))
