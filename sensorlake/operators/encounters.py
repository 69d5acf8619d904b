"""Spatiotemporal self-join that finds drives of different vehicles at the same place and time.

Samples are bucketed by space and time (the ``box`` column) and compared only with samples in
nearby buckets. The spatial grid uses Earth-centred Cartesian coordinates, so it has no
discontinuity at the poles or the antimeridian. Chord distance never exceeds great-circle distance,
so bucketing cannot miss a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import event_time_ms
from sensorlake.functions.geo import EARTH_RADIUS_KM, haversine_km, is_valid_position
from sensorlake.functions.readings import all_present
from sensorlake.schema import SAMPLE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.joins import lookup_join
from sensorlake.skew.neighbours import self_join_across_owners

# Bucket size as a multiple of the distance and time thresholds. Larger buckets mean less row
# replication but more candidate pairs to compare.
_BUCKET_SIZE_FACTOR = 8
_ROUNDING_MARGIN = 1.001


def _scaled_coordinates(within_m: float, within_ms: float) -> dict[str, Column]:
    """Return a sample's x, y, z and time coordinates in units of the bucket size."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    radius = 1000 * EARTH_RADIUS_KM / (_BUCKET_SIZE_FACTOR * within_m)
    return {
        "box_x": radius * F.cos(lat) * F.cos(lon),
        "box_y": radius * F.cos(lat) * F.sin(lon),
        "box_z": radius * F.sin(lat),
        "box_t": F.col("clock") / (_BUCKET_SIZE_FACTOR * within_ms),
    }


def _explode_to_nearby_buckets(
    positions: DataFrame, axes: dict[str, Column]
) -> DataFrame:
    """Replicate each row to every bucket in range; ``at_home`` flags the bucket containing it."""
    search_radius = _ROUNDING_MARGIN / _BUCKET_SIZE_FACTOR
    exploded = positions.withColumns(axes).withColumn(
        "home", F.xxhash64(*map(F.floor, axes))
    )
    for axis in axes:
        low = F.floor(F.col(axis) - search_radius)
        high = F.floor(F.col(axis) + search_radius)
        bucket_indices = F.when(low == high, F.array(low)).otherwise(F.array(low, high))
        exploded = exploded.withColumn(axis, F.explode(bucket_indices))
    bucket_id = F.xxhash64(*axes)
    is_primary = bucket_id == F.col("home")
    return exploded.select(
        *positions.columns, bucket_id.alias("box"), is_primary.alias("at_home")
    )


def vehicle_encounters(
    samples: DataFrame, within_m: float = 50.0, within_ms: float = 5_000
) -> DataFrame:
    """Return drive pairs of different vehicles with samples within the distance and time limits.

    ``veh_a`` is the smaller id; ``first_ms`` and ``last_ms`` are timestamps from its drive.
    Single-vehicle buckets are filtered out first, so most samples are never shuffled.
    """
    if within_m <= 0 or within_ms <= 0:
        raise ValueError("the meeting distance and time must be above 0")
    positions = samples.where(
        all_present(*SAMPLE_KEY, "day_num") & is_valid_position()
    ).select(*SAMPLE_KEY, "latitude", "longitude", event_time_ms().alias("clock"))
    bucketed = _explode_to_nearby_buckets(
        positions, _scaled_coordinates(within_m, within_ms)
    )
    min_primary_veh_id = F.min(F.when(F.col("at_home"), F.col("veh_id")))
    shared_buckets = (
        bucketed.groupBy("box")
        .agg((min_primary_veh_id < F.max("veh_id")).alias("is_shared"))
        .where("is_shared")
        .select("box")
    )
    candidates = checkpoint(
        lookup_join(bucketed, shared_buckets, ["box"], "left_semi").distinct()
    )
    distance_m = 1000 * haversine_km(
        "a.latitude", "a.longitude", "b.latitude", "b.longitude"
    )
    return (
        self_join_across_owners(candidates, "box", owner="veh_id", seeking="at_home")
        .where(F.col("a.veh_id") < F.col("b.veh_id"))
        .where(F.abs(F.col("a.clock") - F.col("b.clock")) <= within_ms)
        .where(distance_m <= within_m)
        .groupBy("a.veh_id", "a.trip", "b.veh_id", "b.trip")
        .agg(F.min(distance_m), F.min("a.timestamp_ms"), F.max("a.timestamp_ms"))
        .toDF(
            "veh_a",
            "trip_a",
            "veh_b",
            "trip_b",
            "min_distance_m",
            "first_ms",
            "last_ms",
        )
    )
