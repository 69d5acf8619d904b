"""Aggregations that may trade accuracy for small, mergeable intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import DAYS_PER_WEEK, day_no
from sensorlake.functions.engine import is_moving
from sensorlake.functions.geo import grid_cell, is_valid_position
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.parameters import SPEEDING_KMH, validate_threshold

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Bounds the relative rank error of a percentile at 0.1%.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = (50, 85, 99)


def daily_fleet_sketches(samples: DataFrame) -> DataFrame:
    """Return each day's sample count and HyperLogLog sketches of its vehicles and trips."""
    return (
        samples.where(all_present("day_num"))
        .groupBy(day_no().alias("day_no"))
        .agg(
            F.count("*").alias("samples"),
            F.hll_sketch_agg("veh_id", _SKETCH_PRECISION).alias("vehicles"),
            F.hll_sketch_agg("trip", _SKETCH_PRECISION).alias("trips"),
        )
    )


def approx_fleet_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips per day, per week and overall from daily sketches."""

    def estimate_distinct(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(col_name)

    day = F.col("day_no")
    periods = {"day": day, "week": F.floor(day / DAYS_PER_WEEK), "all": F.lit(0)}
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["samples", "vehicles", "trips"], list(periods), "grain", "period_no")
        .groupBy("grain", "period_no")
        .agg(
            F.sum("samples").alias("samples"),
            estimate_distinct("vehicles"),
            estimate_distinct("trips"),
        )
    )


def approx_vehicle_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate speed and rpm percentiles while moving, per vehicle and fleet-wide (null id)."""

    def estimate_percentiles(measure: str) -> Column:
        quantiles = [percent / 100 for percent in _PERCENTILES]
        estimates = F.percentile_approx(
            finite(measure), quantiles, _PERCENTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite(measure)).alias("value_count"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )

    return (
        samples.where(all_present("veh_id") & is_moving())
        .rollup("veh_id")
        .agg(
            F.array(
                estimate_percentiles("speed_kmh"), estimate_percentiles("engine_rpm")
            ).alias("measures")
        )
        .select("veh_id", F.inline("measures"))
        .where(F.col("value_count") > 0)
    )


def speeding_hotspots(
    samples: DataFrame,
    threshold: float = SPEEDING_KMH,
    one_in: int = 1000,
    cells_per_degree: int = 500,
) -> DataFrame:
    """Return the map cells that contain more than ``1 / one_in`` of all speeding samples.

    Uses exact counts, since per-cell counts merge as cheaply as a heavy-hitter sketch would.
    """
    validate_threshold(threshold)
    cell_counts = (
        samples.where(is_valid_position() & is_above("speed_kmh", threshold))
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("speeding_records"))
    )
    total = cell_counts.agg(F.sum("speeding_records")).scalar()
    return cell_counts.withColumn("total_records", total).where(
        F.col("speeding_records") * one_in > F.col("total_records")
    )
