"""Per-trip reports. Pass ``trip`` to filter to one trip; an unknown trip returns no rows.

Trips are keyed by trip number alone, even if several vehicles use the same number. Pass
``by=DRIVE_KEY`` to group by vehicle as well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import km_from_previous
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import (
    finite,
    all_present,
    nullify_non_finite_readings,
)
from sensorlake.operators.selection import filter_samples
from sensorlake.parameters import MAX_TIMELINE_LIMIT, TIMELINE_LIMIT, validate_limit
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join

TRIP_KEY = ("trip",)
TRACK_ORDER = ("timestamp_ms", "latitude", "longitude")
TIMELINE_SOURCE_COLUMNS = ("timestamp_ms", "speed_kmh", "engine_rpm", "maf_g_sec")
TIMELINE_COLUMNS = ("timestamp_ms", "speed_kmh", "rpm", "maf_g_per_s")


def _build_tracks(
    samples: DataFrame, by: Sequence[str], *extra_cols: str
) -> SkewAwareGroups:
    """Order each trip's rows and add ``segment_km``; rows without a position leave gaps."""
    columns = dict.fromkeys((*by, *TRACK_ORDER, *extra_cols))
    rows = nullify_non_finite_readings(samples.where(all_present(*by)).select(*columns))
    return (
        SkewAwareGroups.of(rows, by)
        .order_by(*TRACK_ORDER)
        .with_previous("latitude", "longitude")
        .with_columns(segment_km=km_from_previous())
    )


def trip_segments(
    samples: DataFrame, trip: int | None = None, by: Sequence[str] = TRIP_KEY
) -> DataFrame:
    """Return each sample with its distance from the previous sample and the cumulative distance.

    If either sample has no position, ``segment_km`` is null and ``total_km`` is unchanged.
    """
    return (
        _build_tracks(filter_samples(samples, trip=trip), by)
        .with_running_totals(seq_no=F.lit(1), total_km=F.col("segment_km"))
        .rows()
        .select(
            *by,
            "seq_no",
            *TRACK_ORDER,
            F.col("prev.latitude").alias("prev_lat"),
            F.col("prev.longitude").alias("prev_lon"),
            "segment_km",
            "total_km",
        )
    )


def trip_totals(samples: DataFrame, by: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Return the trip summary together with each trip's sample count."""
    vehicle_agg = {} if "veh_id" in by else {"veh_id": F.min("veh_id")}
    return _build_tracks(samples, by, "veh_id", "speed_kmh").agg(
        samples=F.count("*"),
        **vehicle_agg,
        start_time=F.min("timestamp_ms"),
        end_time=F.max("timestamp_ms"),
        distance_km=round_half_up(F.sum("segment_km"), 3),
        avg_speed=round_half_up(F.avg("speed_kmh"), 2),
    )


def trip_summary(
    samples: DataFrame, trip: int | None = None, by: Sequence[str] = TRIP_KEY
) -> DataFrame:
    """Return each trip's vehicle, start and end time, GPS distance and mean speed.

    The distance is null if no two consecutive samples both have a position.
    """
    return trip_totals(filter_samples(samples, trip=trip), by).drop("samples")


def _build_timelines(
    samples: DataFrame, trip: int | None, limit: int
) -> SkewAwareGroups:
    validate_limit(limit, MAX_TIMELINE_LIMIT)
    rows = filter_samples(samples, trip=trip).where(all_present("trip"))
    series = rows.select("trip", *map(finite, TIMELINE_SOURCE_COLUMNS)).toDF(
        "trip", *TIMELINE_COLUMNS
    )
    return SkewAwareGroups.of(series, TRIP_KEY).first(limit, TIMELINE_COLUMNS, "seq_no")


def trip_timeline_rows(
    samples: DataFrame, trip: int | None = None, limit: int = TIMELINE_LIMIT
) -> DataFrame:
    """Return time, speed, rpm and air flow for each trip's first ``limit`` samples, as rows."""
    return (
        _build_timelines(samples, trip, limit)
        .rows()
        .select("trip", "seq_no", *TIMELINE_COLUMNS)
    )


def trip_timeline(
    samples: DataFrame, trip: int | None = None, limit: int = TIMELINE_LIMIT
) -> DataFrame:
    """Return each trip's first ``limit`` samples as parallel arrays, preserving nulls."""
    sorted_samples = F.sort_array(F.collect_list(F.struct("seq_no", *TIMELINE_COLUMNS)))
    return (
        _build_timelines(samples, trip, limit)
        .agg(count=F.count("*"), series=sorted_samples)
        .select(
            "trip",
            "count",
            *(F.col("series")[name].alias(name) for name in TIMELINE_COLUMNS),
        )
        .withColumnRenamed("timestamp_ms", "timestamps")
    )


def shared_trip_numbers(samples: DataFrame) -> DataFrame:
    """Find trip numbers used by several vehicles, and summarise each vehicle separately."""
    rows = samples.where(all_present(*DRIVE_KEY)).select(
        *DRIVE_KEY, "day_num", *TRACK_ORDER
    )
    shared_trips = (
        rows.groupBy("trip")
        .agg(F.count_distinct("veh_id").alias("vehicles"))
        .where(F.col("vehicles") > 1)
    )
    shared_trip_samples = checkpoint(lookup_join(rows, shared_trips, TRIP_KEY))
    return _build_tracks(
        shared_trip_samples, ("trip", "veh_id"), "vehicles", "day_num"
    ).agg(
        vehicles=F.max("vehicles"),
        samples=F.count("*"),
        start_day=F.min("day_num"),
        distance_km=round_half_up(F.sum("segment_km"), 3),
    )
