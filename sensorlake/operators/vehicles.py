"""Per-vehicle reports. Pass ``veh_id`` to filter to one vehicle; an unknown id returns no rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.engine import (
    anomaly_rules,
    count_rule_violations,
    estimated_fuel_l,
    is_anomalous,
)
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import finite, all_present
from sensorlake.operators.selection import filter_samples
from sensorlake.schema import DRIVE_KEY


def vehicle_last_position(
    samples: DataFrame, veh_id: int | None = None, latest_trip: bool = False
) -> DataFrame:
    """Return the position, speed and time of each vehicle's latest sample that has a position.

    Samples are ordered by ``timestamp_ms``; ties go to the greatest latitude, longitude and speed.
    The timestamp resets with every trip, so set ``latest_trip`` to order by ``day_num`` first.
    """
    candidate = F.struct(
        *([finite("day_num")] if latest_trip else []),
        finite("timestamp_ms").alias("timestamp"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        finite("speed_kmh").alias("speed"),
    )
    return (
        filter_samples(samples, veh_id=veh_id)
        .where(all_present("veh_id", "latitude", "longitude"))
        .groupBy("veh_id")
        .agg(F.max(candidate).alias("last"))
        .select("veh_id", "last.lat", "last.lon", "last.speed", "last.timestamp")
    )


def vehicle_summary(samples: DataFrame, veh_id: int | None = None) -> DataFrame:
    """Return trip count, mean speed and rpm, estimated fuel and anomaly count per vehicle.

    Vehicles without trips are omitted, but samples with a null trip number still count. Metrics
    with no valid readings are null, and ``anomalies`` counts a sample once per violated rule.
    """
    return (
        filter_samples(samples, veh_id=veh_id)
        .where(all_present("veh_id"))
        .groupBy("veh_id")
        .agg(
            F.count_distinct("trip").alias("total_trips"),
            round_half_up(F.avg(finite("speed_kmh")), 2).alias("avg_speed"),
            round_half_up(F.avg(finite("engine_rpm")), 1).alias("avg_rpm"),
            round_half_up(estimated_fuel_l(), 4).alias("estimated_fuel"),
            F.sum(count_rule_violations()).alias("anomalies"),
        )
        .where(F.col("total_trips") > 0)
    )


def anomaly_counts(samples: DataFrame, by: Sequence[str] = DRIVE_KEY) -> DataFrame:
    """Count violations of each physical plausibility rule per group, including null keys.

    ``anomalies`` sums over all rules, while ``anomalous_rows`` counts each sample at most once.
    """
    return samples.groupBy(*by).agg(
        F.count("*").alias("samples"),
        *(F.count_if(rule).alias(name) for name, rule in anomaly_rules().items()),
        F.sum(count_rule_violations()).alias("anomalies"),
        F.count_if(is_anomalous()).alias("anomalous_rows"),
    )


def estimated_fuel(samples: DataFrame, by: Sequence[str] = DRIVE_KEY) -> DataFrame:
    """Estimate litres of fuel per group from air flow, with the number of samples used."""
    return samples.groupBy(*by).agg(
        F.count("*").alias("samples"),
        F.count_if(finite("maf_g_sec") >= 0).alias("air_flow_samples"),
        round_half_up(estimated_fuel_l(), 4).alias("estimated_fuel"),
    )
