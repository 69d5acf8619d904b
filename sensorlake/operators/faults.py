"""Sensor and engine fault detection for vehicle maintenance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import DAYS_PER_WEEK, day_no, ms_from_previous, week_no
from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH, is_anomalous
from sensorlake.functions.geo import km_from_previous, kmh_from_previous
from sensorlake.functions.numeric import fraction_where
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.operators.drives import (
    MAX_GAP_MS,
    drive_points,
    find_episodes,
    gps_fixes,
    speed_points,
)
from sensorlake.schema import SAMPLE_KEY
from sensorlake.skew.quantiles import median, cumulative_distribution


def sampling_gaps(samples: DataFrame) -> DataFrame:
    """Summarize each drive's sampling intervals and dropouts, to check the assumed 1 s interval."""
    intervals = (
        drive_points(samples, copies=F.count("*"))
        .with_previous("timestamp_ms")
        .with_columns(interval_ms=ms_from_previous())
        .where(F.col("interval_ms").isNotNull())
        .collapse("interval_ms", occurrences=F.count("*"))
    )
    dropouts = F.when(
        F.col("interval_ms") > MAX_GAP_MS, F.col("occurrences")
    ).otherwise(0)
    return cumulative_distribution(intervals, "interval_ms").agg(
        intervals=F.sum("occurrences"),
        median_interval_ms=median("interval_ms"),
        longest_interval_ms=F.max("interval_ms"),
        dropouts=F.sum(dropouts),
        dropout_ms=F.sum(dropouts * F.col("interval_ms")),
    )


def gps_jumps(samples: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Detect jumps between consecutive GPS fixes that imply a speed above ``max_kmh``.

    Jumps inflate trip distances. A single outlier fix produces two: off the track and back.
    """
    return (
        gps_fixes(samples)
        .with_previous("timestamp_ms", "latitude", "longitude")
        .rows()
        .select(
            *SAMPLE_KEY,
            F.col("prev.timestamp_ms").alias("prev_timestamp_ms"),
            km_from_previous().alias("jump_km"),
            kmh_from_previous().alias("implied_kmh"),
        )
        .where(F.col("implied_kmh") > max_kmh)
    )


def stuck_speed_runs(samples: DataFrame, min_points: int = 20) -> DataFrame:
    """Detect runs where the speed sensor is stuck at one positive value, even across dropouts."""
    runs = find_episodes(
        speed_points(samples).with_previous("speed_kmh"),
        inside=F.col("speed_kmh") > 0,
        continues=F.col("speed_kmh") == F.col("prev.speed_kmh"),
        speed_kmh=F.max("speed_kmh"),
    )
    return runs.where(F.col("points") >= min_points).drop("episode_no")


def fuel_trim_faults(
    samples: DataFrame, tolerance_pct: float = 10.0, min_samples: int = 30
) -> DataFrame:
    """Flag engines running lean or rich by mean total fuel trim per cylinder bank and week.

    Total trim is short-term plus long-term trim. Positive trim means the engine needs extra fuel,
    so it runs lean. Weeks with fewer than ``min_samples`` readings get the status ``too_few``.
    """

    def total_trim(bank: int) -> Column:
        short, long = (
            finite(f"{term}_term_fuel_trim_b{bank}_pct") for term in ("short", "long")
        )
        return F.struct(F.lit(bank).alias("bank"), (short + long).alias("trim_pct"))

    status = (
        F.when(F.col("samples") < min_samples, "too_few")
        .when(F.col("mean_trim_pct") > tolerance_pct, "lean")
        .when(F.col("mean_trim_pct") < -tolerance_pct, "rich")
        .otherwise("ok")
    )
    return (
        samples.where(all_present("veh_id", "day_num") & is_above("engine_rpm", 0))
        .select(
            "veh_id",
            week_no().alias("week_no"),
            F.inline(F.array(*map(total_trim, (1, 2)))),
        )
        .where(F.col("trim_pct").isNotNull())
        .groupBy("veh_id", "week_no", "bank")
        .agg(
            F.count("*").alias("samples"),
            F.avg("trim_pct").alias("mean_trim_pct"),
            fraction_where(F.abs("trim_pct") > tolerance_pct).alias("outside_share"),
        )
        .withColumn("status", status)
    )


def rolling_anomaly_rate(
    samples: DataFrame,
    days: int = DAYS_PER_WEEK,
    min_anomalous: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Compare each vehicle's daily anomaly rate with a trailing baseline to detect failing sensors.

    ``alert`` is set when a day has at least ``min_anomalous`` anomalous samples and its rate
    exceeds ``factor`` times that of the preceding ``days``. The window runs over one row per
    vehicle and day, so partition size is bounded by the number of days.
    """
    prior_window = (
        Window.partitionBy("veh_id").orderBy("day_no").rangeBetween(-days, -1)
    )
    prior_samples = F.sum("samples").over(prior_window)
    exceeds_baseline = F.coalesce(
        F.col("rate") > factor * F.col("prior_rate"), F.lit(False)
    )
    return (
        samples.where(all_present("veh_id", "day_num"))
        .groupBy("veh_id", day_no().alias("day_no"))
        .agg(
            F.count("*").alias("samples"), F.count_if(is_anomalous()).alias("anomalous")
        )
        .select(
            "*",
            (F.col("anomalous") / F.col("samples")).alias("rate"),
            F.coalesce(prior_samples, F.lit(0)).alias("prior_samples"),
            (F.sum("anomalous").over(prior_window) / prior_samples).alias("prior_rate"),
        )
        .withColumn("alert", (F.col("anomalous") >= min_anomalous) & exceeds_baseline)
    )
