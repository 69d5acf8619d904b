"""Geospatial fleet reports: speeds by location, origin-destination flows and daily positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import SECOND_MS, DAYS_PER_WEEK, day_no
from sensorlake.functions.geo import CELL_COLUMNS, grid_cell, is_valid_position
from sensorlake.functions.numeric import fraction_where
from sensorlake.functions.readings import is_at_least, all_present
from sensorlake.parameters import SPEEDING_KMH
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY, TEXT_COLUMNS
from sensorlake.session import checkpoint
from sensorlake.skew.quantiles import distribution, median, quantile


def road_speed_grid(samples: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Compute mean and exact 85th-percentile speed per grid cell (about 100 metres by default)."""
    valid_samples = samples.where(
        is_valid_position() & is_at_least("speed_kmh", 0)
    ).select(*grid_cell(cells_per_degree), "veh_id", "speed_kmh")
    cell_stats = valid_samples.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("samples"),
        F.count_distinct("veh_id").alias("vehicles"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        fraction_where(F.col("speed_kmh") == 0).alias("stopped_share"),
        fraction_where(F.col("speed_kmh") > SPEEDING_KMH).alias("speeding_share"),
    )
    p85_speeds = distribution(valid_samples, CELL_COLUMNS, "speed_kmh").agg(
        p85_speed_kmh=quantile("speed_kmh", 85)
    )
    return cell_stats.join(p85_speeds, list(CELL_COLUMNS)).select(
        *CELL_COLUMNS,
        "samples",
        "vehicles",
        "avg_speed_kmh",
        "p85_speed_kmh",
        "stopped_share",
        "speeding_share",
    )


def origin_destination_flows(
    samples: DataFrame, areas_per_degree: int = 100
) -> DataFrame:
    """Count drives between areas of about a kilometre and compute their exact median duration.

    A drive runs from its earliest to its latest GPS fix; drives with a single fix are excluded.
    """
    timestamp = F.col("timestamp_ms")
    flow_key = ["from_y", "from_x", "to_y", "to_x"]
    drives = checkpoint(
        samples.where(all_present(*SAMPLE_KEY) & is_valid_position())
        .groupBy(*DRIVE_KEY)
        .agg(
            F.min(F.struct(timestamp, "latitude", "longitude")).alias("start"),
            F.min(F.struct(-timestamp, "latitude", "longitude")).alias("end"),
            ((F.max(timestamp) - F.min(timestamp)) / SECOND_MS).alias("duration_s"),
        )
        .where(F.col("duration_s") > 0)
        .select(
            F.floor(F.col("start.latitude") * areas_per_degree).alias("from_y"),
            F.floor(F.col("start.longitude") * areas_per_degree).alias("from_x"),
            F.floor(F.col("end.latitude") * areas_per_degree).alias("to_y"),
            F.floor(F.col("end.longitude") * areas_per_degree).alias("to_x"),
            "veh_id",
            "duration_s",
        )
    )
    flow_counts = drives.groupBy(flow_key).agg(
        F.count("*").alias("drives"), F.count_distinct("veh_id").alias("vehicles")
    )
    median_durations = distribution(drives, flow_key, "duration_s").agg(
        median_duration_s=median("duration_s")
    )
    return flow_counts.join(median_durations, flow_key)


def daily_position_snapshots(
    samples: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forward-fill each vehicle's last known position daily while it is less than ``days`` old.

    The window runs over one row per vehicle and day, so the number of days bounds its partitions.
    """
    daily_positions = checkpoint(
        samples.where(
            all_present("veh_id", "day_num", "timestamp_ms") & is_valid_position()
        )
        .groupBy("veh_id", day_no().alias("seen_on"))
        .agg(
            F.max(F.struct("day_num", "timestamp_ms", "latitude", "longitude")).alias(
                "last"
            )
        )
    )
    max_day = daily_positions.agg(F.max("seen_on")).scalar()
    seen_on = F.col("seen_on")
    next_seen_on = F.lead(seen_on).over(Window.partitionBy("veh_id").orderBy(seen_on))
    return (
        daily_positions.withColumn(
            "until", F.least(seen_on + days - 1, next_seen_on - 1, max_day)
        )
        .withColumn("day_no", F.explode(F.sequence(seen_on, "until")))
        .select(
            "veh_id",
            "day_no",
            "last.latitude",
            "last.longitude",
            (F.col("day_no") - seen_on).cast("int").alias("age_days"),
        )
    )


def map_feature_speeds(samples: DataFrame) -> DataFrame:
    """Compute mean speed and stopped share per intersection, bus stop and road feature.

    Labels are trimmed and lowercased before grouping.
    """

    def build_label(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lower(F.trim(text)).alias("label"))

    intersection = build_label("intersection", F.col("intersection"))
    bus_stop = build_label("bus_stop", F.col("bus_stops"))
    features = F.split(F.coalesce("focus_points", F.lit("")), ";")
    labels = F.array_union(
        F.array(intersection, bus_stop),
        F.transform(features, lambda feature: build_label("focus_point", feature)),
    )
    return (
        samples.where(
            is_at_least("speed_kmh", 0) & F.coalesce(*TEXT_COLUMNS).isNotNull()
        )
        .select("veh_id", "speed_kmh", F.inline(labels))
        .where(F.col("label") != "")
        .groupBy("kind", "label")
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("veh_id").alias("vehicles"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
            fraction_where(F.col("speed_kmh") == 0).alias("stopped_share"),
        )
    )
