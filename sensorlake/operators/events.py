"""Top-N rankings of trips and vehicles by speeding or high-rpm sample count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import day_no
from sensorlake.functions.engine import is_moving
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.operators.selection import filter_samples
from sensorlake.parameters import (
    EVENT_LIMIT,
    HIGH_RPM,
    MAX_EVENT_LIMIT,
    SPEEDING_KMH,
    validate_limit,
    validate_threshold,
)
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.ordering import top_n_per_key

# A clock reset can shift a trip's start, which splits the trip into several rows in the ranking.
SPEEDING_GROUP_KEY = (*DRIVE_KEY, "day_num")


def most_first(count: str, group_cols: Sequence[str]) -> list[Column]:
    """Return the ranking order: ``count`` descending, then ``group_cols`` with nulls first."""
    return [F.desc(count), *map(F.asc_nulls_first, group_cols)]


def _rank_top_groups(
    groups: DataFrame, order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` groups with ``rank_no``; each task emits only its local top N."""
    validate_limit(limit, MAX_EVENT_LIMIT)
    rank_no = F.row_number().over(Window.orderBy(*order)).alias("rank_no")
    return groups.orderBy(*order).limit(limit).select(rank_no, "*")


def speeding_events(
    samples: DataFrame,
    threshold: float = SPEEDING_KMH,
    veh_id: int | None = None,
    day_min: float | None = None,
    day_max: float | None = None,
    limit: int = EVENT_LIMIT,
) -> DataFrame:
    """Return the vehicle trips with the most samples strictly above ``threshold`` km/h.

    Peak and mean speed cover those samples only. Samples with a missing vehicle, trip or day are
    grouped under null rather than dropped.
    """
    validate_threshold(threshold)
    trips = (
        filter_samples(samples, veh_id=veh_id, day_min=day_min, day_max=day_max)
        .where(is_above("speed_kmh", threshold))
        .withColumn("day_num", finite("day_num"))
        .groupBy(*SPEEDING_GROUP_KEY)
        .agg(
            F.count("*").alias("speeding_records"),
            round_half_up(F.max("speed_kmh"), 2).alias("max_speed_kmh"),
            round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed_kmh"),
        )
    )
    return _rank_top_groups(
        trips, most_first("speeding_records", SPEEDING_GROUP_KEY), limit
    )


def high_rpm_driving(
    samples: DataFrame,
    threshold: float = HIGH_RPM,
    veh_id: int | None = None,
    limit: int = EVENT_LIMIT,
) -> DataFrame:
    """Return the vehicle trips with the most samples strictly above ``threshold`` rpm while moving.

    Rpm and speed metrics cover those samples only. Samples with a missing vehicle or trip are
    grouped under null rather than dropped.
    """
    validate_threshold(threshold)
    trips = (
        filter_samples(samples, veh_id=veh_id)
        .where(is_above("engine_rpm", threshold) & is_moving())
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("high_rpm_samples"),
            round_half_up(F.max("engine_rpm"), 1).alias("max_rpm"),
            round_half_up(F.avg("engine_rpm"), 1).alias("avg_rpm"),
            round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed_kmh"),
        )
    )
    return _rank_top_groups(trips, most_first("high_rpm_samples", DRIVE_KEY), limit)


def top_speeding_vehicle(
    samples: DataFrame, threshold: float = SPEEDING_KMH, limit: int = 1
) -> DataFrame:
    """Return the ``limit`` vehicles with the most samples above ``threshold`` km/h."""
    validate_threshold(threshold)
    vehicles = (
        samples.where(all_present("veh_id") & is_above("speed_kmh", threshold))
        .groupBy("veh_id")
        .agg(F.count("*").alias("events"))
    )
    return _rank_top_groups(vehicles, most_first("events", ["veh_id"]), limit)


def daily_top_speeders(
    samples: DataFrame, threshold: float = SPEEDING_KMH, limit: int = 3
) -> DataFrame:
    """Return each day's top vehicles by speeding sample count, with their share of the daily total.

    Spark applies the limit in every task before the shuffle, so each day's partition stays small.
    """
    validate_threshold(threshold)
    validate_limit(limit, MAX_EVENT_LIMIT)
    vehicle_days = checkpoint(
        samples.where(
            all_present("veh_id", "day_num") & is_above("speed_kmh", threshold)
        )
        .groupBy(day_no().alias("day_no"), "veh_id")
        .agg(F.count("*").alias("events"), F.max("speed_kmh").alias("max_speed_kmh"))
    )
    daily_totals = (
        vehicle_days.groupBy("day_no").agg(F.sum("events")).toDF("day", "day_events")
    )
    day_share = (F.col("events") / F.col("day_events")).alias("day_share")
    return (
        top_n_per_key(
            vehicle_days, ["day_no"], most_first("events", ["veh_id"]), limit, "rank_no"
        )
        .join(daily_totals, F.col("day_no").eqNullSafe(F.col("day")))
        .select("day_no", "rank_no", "veh_id", "events", "max_speed_kmh", day_share)
    )
