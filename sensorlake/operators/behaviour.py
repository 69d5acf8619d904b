"""Driving behaviour metrics: speeding, high rpm, harsh manoeuvres and idling."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.clock import SECOND_MS, ms_from_previous
from sensorlake.functions.engine import (
    MAX_PLAUSIBLE_KMH,
    fuel_litres,
    is_moving,
    speed_limit_kmh,
)
from sensorlake.functions.numeric import fraction_where
from sensorlake.functions.readings import (
    is_above,
    is_at_least,
    null_if_negative,
    all_present,
)
from sensorlake.operators.drives import (
    drive_points,
    find_episodes,
    is_within_max_gap,
    speed_points,
)
from sensorlake.parameters import HIGH_RPM, SPEEDING_KMH, validate_threshold
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY

_WINDOWS_PER_SLICE = 30


def speeding_episodes(samples: DataFrame, threshold: float = SPEEDING_KMH) -> DataFrame:
    """Return episodes above ``threshold`` km/h with their start, end, peak and mean speed.

    An episode ends at a dropout or a point at or below the threshold, and may be a single point.
    """
    validate_threshold(threshold)
    return find_episodes(
        speed_points(samples).with_previous("timestamp_ms", "speed_kmh"),
        inside=F.col("speed_kmh") > threshold,
        continues=(F.col("prev.speed_kmh") > threshold) & is_within_max_gap(),
        max_speed_kmh=F.max("speed_kmh"),
        avg_speed_kmh=F.avg("speed_kmh"),
    ).withColumn("episode_no", F.col("episode_no").cast("int"))


def idling_episodes(samples: DataFrame, min_duration_ms: float = 30_000) -> DataFrame:
    """Return idling episodes of at least ``min_duration_ms`` with their fuel consumption.

    Idling means zero speed with the engine running. Fuel is estimated from the episode's mean air
    flow over its full duration, and is null if there are no air flow readings.
    """
    points = drive_points(
        samples.where(all_present("engine_rpm") & is_at_least("speed_kmh", 0)),
        idles=(F.max("speed_kmh") == 0) & (F.max("engine_rpm") > 0),
        air_flow=F.max(null_if_negative("maf_g_sec")),
    )
    episodes = find_episodes(
        points.with_previous("timestamp_ms", "idles"),
        inside=F.col("idles"),
        continues=F.col("prev.idles") & is_within_max_gap(),
        air_flow=F.avg("air_flow"),
    )
    duration_ms = F.col("end_ms") - F.col("start_ms")
    fuel_l = fuel_litres(F.col("air_flow") * (duration_ms / SECOND_MS)).alias("fuel_l")
    long_episodes = episodes.where(duration_ms >= min_duration_ms)
    return long_episodes.select(*DRIVE_KEY, "start_ms", "end_ms", "points", fuel_l)


def harsh_events(
    samples: DataFrame, min_rate_kmh_s: float = 12.0, max_step_ms: float = 5_000
) -> DataFrame:
    """Detect harsh braking and acceleration between consecutive plausible speed readings.

    Each pair of points is evaluated independently; pairs over ``max_step_ms`` apart are skipped.
    """
    rate = (
        SECOND_MS * (F.col("speed_kmh") - F.col("prev.speed_kmh")) / ms_from_previous()
    )
    return (
        speed_points(samples.where(F.col("speed_kmh") <= MAX_PLAUSIBLE_KMH))
        .with_previous("timestamp_ms", "speed_kmh")
        .rows()
        .where((ms_from_previous() <= max_step_ms) & (F.abs(rate) >= min_rate_kmh_s))
        .select(
            *SAMPLE_KEY,
            F.when(rate > 0, "acceleration").otherwise("braking").alias("kind"),
            F.col("prev.speed_kmh").alias("from_kmh"),
            F.col("speed_kmh").alias("to_kmh"),
            rate.alias("rate_kmh_s"),
        )
    )


def _rolling_count(
    count_expr: Column, window_spec: WindowSpec, window_ms: int
) -> Column:
    """Evaluate ``count_expr`` over the trailing ``window_ms``, with both bounds inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for dense samples.
    Subtracting two cumulative counts avoids that cost.
    """
    cumulative = count_expr.over(window_spec.rangeBetween(Window.unboundedPreceding, 0))
    up_to_start = count_expr.over(
        window_spec.rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    at_start = count_expr.over(window_spec.rangeBetween(-window_ms, -window_ms))
    return cumulative - up_to_start + at_start


def sustained_high_rpm(
    samples: DataFrame,
    threshold: float = HIGH_RPM,
    window_ms: int = 10_000,
    min_points: int = 3,
) -> DataFrame:
    """Return drives with sustained high rpm while moving, ignoring brief gear-change spikes.

    A high-rpm point is sustained if its trailing window has at least ``min_points`` points and at
    least half of them are high. Drives are partitioned into time slices, and the last
    ``window_ms`` of each slice is replicated into the next so that windows are complete.
    """
    validate_threshold(threshold)
    timestamp = F.col("timestamp_ms")
    slice_ms = window_ms * _WINDOWS_PER_SLICE
    primary_slice = F.floor(timestamp / slice_ms)
    target_slices = F.sequence(
        primary_slice, F.floor((timestamp + window_ms) / slice_ms)
    )
    slice_window = Window.partitionBy(*DRIVE_KEY, "slice").orderBy(timestamp)
    point_count = _rolling_count(F.count("*"), slice_window, window_ms)
    high_count = _rolling_count(F.count_if("high"), slice_window, window_ms)
    return (
        samples.where(all_present(*SAMPLE_KEY, "engine_rpm", "speed_kmh"))
        .groupBy(*SAMPLE_KEY)
        .agg(F.bool_or(is_above("engine_rpm", threshold) & is_moving()).alias("high"))
        .withColumn("slice", F.explode(target_slices))
        .withColumn(
            "held", F.col("high") & point_count.between(min_points, 2 * high_count)
        )
        .where(F.col("slice") == primary_slice)
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("points"),
            F.count_if("high").alias("high_points"),
            F.count_if("held").alias("sustained_points"),
            F.min(F.when(F.col("held"), timestamp)).alias("first_sustained_ms"),
        )
        .where(F.col("sustained_points") > 0)
    )


def posted_limit_violations(samples: DataFrame) -> DataFrame:
    """Aggregate violation counts and excess speed per vehicle and posted speed limit.

    Samples without a known limit are excluded. Excess speed metrics cover violations only.
    """
    is_violation = F.col("speed_kmh") > F.col("limit_kmh")
    excess_kmh = F.when(is_violation, F.col("speed_kmh") - F.col("limit_kmh"))
    return (
        samples.withColumn("limit_kmh", speed_limit_kmh())
        .where(all_present("veh_id", "limit_kmh") & is_at_least("speed_kmh", 0))
        .groupBy("veh_id", "limit_kmh")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_violation).alias("violations"),
            fraction_where(is_violation).alias("violation_share"),
            F.count_distinct(F.when(is_violation, F.col("trip"))).alias(
                "violating_trips"
            ),
            F.max(excess_kmh).alias("max_excess_kmh"),
            F.avg(excess_kmh).alias("avg_excess_kmh"),
        )
    )


def timeline_resample(samples: DataFrame) -> DataFrame:
    """Resample each drive's speed to 1 Hz by linear interpolation, leaving dropouts unfilled."""
    timestamp = F.col("timestamp_ms")
    speed = F.col("speed_kmh")
    prev_timestamp = F.col("prev.timestamp_ms")
    prev_speed = F.col("prev.speed_kmh")
    second_after_prev = F.when(
        is_within_max_gap(), F.floor(prev_timestamp / SECOND_MS) + 1
    )
    first_second = F.coalesce(second_after_prev, F.ceil(timestamp / SECOND_MS))
    last_second = F.floor(timestamp / SECOND_MS)
    grid_ms = F.col("second_no") * float(SECOND_MS)
    speed_delta = (speed - prev_speed) * (grid_ms - prev_timestamp) / ms_from_previous()
    interpolated_speed = prev_speed + speed_delta
    return (
        speed_points(samples)
        .with_previous("timestamp_ms", "speed_kmh")
        .rows()
        .where(first_second <= last_second)
        .withColumn("second_no", F.explode(F.sequence(first_second, last_second)))
        .select(
            *DRIVE_KEY,
            "second_no",
            F.when(grid_ms == timestamp, speed)
            .otherwise(interpolated_speed)
            .alias("speed_kmh"),
            (grid_ms != timestamp).alias("interpolated"),
        )
    )
