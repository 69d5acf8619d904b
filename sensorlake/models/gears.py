"""Infer gears from speed and rpm to distinguish late shifting from unavoidable high rpm.

In gear, rpm is proportional to speed, so a vehicle's gears appear as peaks in the histogram of its
rpm per km/h. The histogram has a fixed number of bins, which bounds the computation per vehicle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH, is_moving
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.parameters import HIGH_RPM
from sensorlake.schema import DRIVE_KEY
from sensorlake.skew.joins import lookup_join

# Plausible rpm per km/h for road vehicles. At low speed, clutch slip makes the ratio unreliable.
_RATIO_RANGE = (8.0, 300.0)
_MIN_SPEED_KMH = 10.0

# Bins are 2% wide. A gear spans two bins on each side of its peak; peaks are over six bins apart.
_BIN_WIDTH = 0.02
_GEAR_BINS = 2
_SPACING_BINS = 6
_MIN_GEAR_SAMPLES = 8
_MIN_GEAR_SHARE = 0.01
_MIN_PROMINENCE = 0.6

# A sample is assigned to a gear if its ratio is within about 8% of the gear's ratio.
_IN_GEAR_TOLERANCE = 0.08
# An upshift is feasible if the resulting rpm would be at least this high.
_MIN_PULLING_RPM = 1500.0
# The highest observed gear counts as top gear if enough gears were observed and its ratio is low enough.
_FULL_GEARBOX_MIN_GEARS = 4
_MAX_TOP_GEAR_RATIO = 40.0


def _filter_moving_samples(samples: DataFrame) -> DataFrame:
    is_valid = (
        is_moving()
        & (F.col("speed_kmh") <= MAX_PLAUSIBLE_KMH)
        & is_above("engine_rpm", 0)
    )
    return samples.where(all_present("veh_id") & is_valid).select(
        *DRIVE_KEY,
        finite("timestamp_ms").alias("timestamp_ms"),
        "speed_kmh",
        "engine_rpm",
        F.try_divide("engine_rpm", "speed_kmh").alias("ratio"),
    )


def estimate_gear_ratios(samples: DataFrame) -> DataFrame:
    """Return each vehicle's observed gears and their rpm per km/h, numbered from the lowest gear.

    A vehicle with a continuously variable transmission has no peaks and therefore no rows.
    """
    vehicle_window = Window.partitionBy("veh_id")

    def over_adjacent_bins(aggregate: Column, radius: int) -> Column:
        return aggregate.over(
            vehicle_window.orderBy("bin").rangeBetween(-radius, radius)
        )

    peak_sort_key = F.struct("in_bin", "bin")
    gear_sample_count = over_adjacent_bins(F.sum("in_bin"), _GEAR_BINS)
    is_gear = (
        (peak_sort_key == over_adjacent_bins(F.max(peak_sort_key), _SPACING_BINS))
        & (gear_sample_count >= _MIN_GEAR_SAMPLES)
        & (gear_sample_count >= _MIN_GEAR_SHARE * F.sum("in_bin").over(vehicle_window))
        & (
            gear_sample_count
            >= _MIN_PROMINENCE * over_adjacent_bins(F.sum("in_bin"), _SPACING_BINS)
        )
    )
    return (
        _filter_moving_samples(samples)
        .where(
            (F.col("speed_kmh") >= _MIN_SPEED_KMH)
            & F.col("ratio").between(*_RATIO_RANGE)
        )
        .groupBy("veh_id", F.floor(F.log("ratio") / _BIN_WIDTH).alias("bin"))
        .agg(F.count("*").alias("in_bin"), F.sum("ratio").alias("ratio_sum"))
        .select(
            "veh_id",
            F.round(
                over_adjacent_bins(F.sum("ratio_sum"), _GEAR_BINS) / gear_sample_count,
                3,
            ).alias("rpm_per_kmh"),
            gear_sample_count.alias("samples"),
            is_gear.alias("is_gear"),
        )
        .where("is_gear")
        .withColumn(
            "gear", F.row_number().over(vehicle_window.orderBy(F.desc("rpm_per_kmh")))
        )
        .select("veh_id", "gear", "rpm_per_kmh", "samples")
    )


def label_gears(samples: DataFrame, threshold: float = HIGH_RPM) -> DataFrame:
    """Label each moving sample with its ``gear`` (null between gears) and ``shifting`` category.

    ``shifting`` is ``normal`` up to ``threshold`` rpm. Above that, it is ``late_shift`` if an
    upshift was feasible, ``necessary`` if not, and ``out_of_gear`` if the gear is unknown. In the
    highest gear of a partially observed gearbox, it is ``top_gear_unknown``.
    """
    gearboxes = (
        estimate_gear_ratios(samples)
        .groupBy("veh_id")
        .agg(F.sort_array(F.collect_list("rpm_per_kmh"), asc=False).alias("gearbox"))
    )
    ratio_errors = F.transform(
        "gearbox", lambda ratio: F.abs(F.log(F.col("ratio") / ratio))
    )
    min_error = F.array_min("mismatches")
    gear = F.when(
        min_error <= _IN_GEAR_TOLERANCE,
        F.array_position("mismatches", min_error).cast("int"),
    )
    upshift_rpm = F.get("gearbox", "gear") * F.col("speed_kmh")
    is_top_gear_known = (F.size("gearbox") >= _FULL_GEARBOX_MIN_GEARS) & (
        F.array_min("gearbox") <= _MAX_TOP_GEAR_RATIO
    )
    shift_category = (
        F.when(F.col("engine_rpm") <= threshold, "normal")
        .when(F.col("gear").isNull(), "out_of_gear")
        .when(upshift_rpm >= _MIN_PULLING_RPM, "late_shift")
        .when(upshift_rpm.isNull() & ~is_top_gear_known, "top_gear_unknown")
        .otherwise("necessary")
    )
    return (
        lookup_join(_filter_moving_samples(samples), gearboxes, ["veh_id"], "left")
        .withColumn("mismatches", ratio_errors)
        .withColumn("gear", gear)
        .select(
            *DRIVE_KEY,
            "timestamp_ms",
            "speed_kmh",
            "engine_rpm",
            "gear",
            F.get("gearbox", F.col("gear") - 1).alias("rpm_per_kmh"),
            F.array_size("gearbox").alias("top_gear"),
            shift_category.alias("shifting"),
        )
    )
