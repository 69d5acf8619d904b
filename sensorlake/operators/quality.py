"""Data quality reports for history and uploads: profiles, coverage, conflicts, drift, lateness."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import (
    HOUR_MS,
    event_time_ms,
    ingestion_time_ms,
    ingestion_date,
)
from sensorlake.functions.engine import estimated_fuel_l, classify_powertrain
from sensorlake.functions.geo import haversine_km, is_valid_position
from sensorlake.functions.numeric import alias_columns, fraction_where
from sensorlake.functions.readings import (
    is_above,
    finite,
    all_present,
    nullify_non_finite_readings,
)
from sensorlake.operators.cleaning import is_clean
from sensorlake.schema import DRIVE_KEY, READING_COLUMNS, SAMPLE_COLUMNS, SAMPLE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join
from sensorlake.skew.quantiles import distribution_near_quantile, median, quantile

DRIFT_COLUMNS = (
    "speed_kmh",
    "engine_rpm",
    "maf_g_sec",
    "absolute_load_pct",
    "outside_air_temp_c",
    "energy_consumption",
)


def _unpivot_values(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per ``value``, with its column index in ``place``.

    Grouping by index is faster than grouping by column name.
    """
    return samples.select(F.posexplode(F.array(*columns)).alias("place", "value"))


def _attach_column_names(
    stats: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Replace column indexes with names. Columns with no values get a row with zero counts."""
    indexed_names = F.posexplode(F.lit(list(columns))).alias("place", "column_name")
    name_lookup = stats.sparkSession.range(0, 1, 1, 1).select(indexed_names)
    return (
        name_lookup.join(stats, "place", "left")
        .drop("place")
        .fillna(0, list(count_columns))
    )


def column_profile(
    samples: DataFrame, columns: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Count null, NaN and infinite values per reading column and summarise the finite ones."""
    finite_value = finite("value")
    counts = {
        "null_count": F.count_if(F.isnull("value")),
        "nan_count": F.count_if(F.isnan("value")),
        "infinite_count": F.count_if(F.abs("value") == math.inf),
        "finite_count": F.count(finite_value),
    }
    stats = (
        _unpivot_values(samples, columns)
        .groupBy("place")
        .agg(
            *alias_columns(**counts),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_pop(finite_value).alias("stddev_value"),
        )
    )
    return _attach_column_names(stats, columns, list(counts))


def sensor_coverage(samples: DataFrame) -> DataFrame:
    """Compute each vehicle's sensor coverage and infer its powertrain from the readings.

    A share counts every sample with a reading, whether or not the reading is plausible.
    """
    has_battery = all_present("hv_battery_soc_pct")
    powertrain = classify_powertrain(
        F.bool_or(is_above("engine_rpm", 0)), F.bool_or(has_battery)
    )
    return (
        samples.where(all_present("veh_id"))
        .groupBy("veh_id")
        .agg(
            F.count("*").alias("samples"),
            fraction_where(all_present("latitude", "longitude")).alias("gps_share"),
            fraction_where(all_present("speed_kmh")).alias("speed_share"),
            fraction_where(all_present("engine_rpm")).alias("rpm_share"),
            fraction_where(all_present("maf_g_sec")).alias("maf_share"),
            fraction_where(has_battery).alias("battery_share"),
            powertrain.alias("powertrain"),
        )
    )


def cleaning_impact(samples: DataFrame) -> DataFrame:
    """Compare each vehicle's metrics before and after cleaning, as reports may read either source.

    Pre-aggregating per drive turns the two distinct trip counts into plain counts.
    """
    is_clean_row = is_clean()
    return (
        samples.where(all_present("veh_id"))
        .groupBy(*DRIVE_KEY)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_clean_row).alias("clean_rows"),
            F.count(finite("speed_kmh")).alias("raw_speeds"),
            F.sum(finite("speed_kmh")).alias("raw_speed_sum"),
            F.sum(F.when(is_clean_row, F.col("speed_kmh"))).alias("clean_speed_sum"),
            estimated_fuel_l().alias("raw_fuel_l"),
            estimated_fuel_l(is_clean_row).alias("clean_fuel_l"),
        )
        .groupBy("veh_id")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("clean_rows").alias("clean_rows"),
            F.count("trip").alias("raw_trips"),
            F.count(F.when(F.col("clean_rows") > 0, F.col("trip"))).alias(
                "clean_trips"
            ),
            F.try_divide(F.sum("raw_speed_sum"), F.sum("raw_speeds")).alias(
                "raw_avg_speed"
            ),
            F.try_divide(F.sum("clean_speed_sum"), F.sum("clean_rows")).alias(
                "clean_avg_speed"
            ),
            F.sum("raw_fuel_l").alias("raw_fuel_l"),
            F.sum("clean_fuel_l").alias("clean_fuel_l"),
        )
    )


def sample_conflicts(samples: DataFrame) -> DataFrame:
    """Find duplicate sample keys and list the columns in which their rows differ.

    Duplicates are detected from the key columns alone; only their rows are compared in full.
    """
    non_key_columns = [name for name in SAMPLE_COLUMNS if name not in SAMPLE_KEY]
    keyed_samples = samples.select(*SAMPLE_COLUMNS).where(all_present(*SAMPLE_KEY))
    duplicate_keys = (
        keyed_samples.groupBy(*SAMPLE_KEY)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )

    def name_if_differing(name: str) -> Column:
        partly_null = f"count({name}) NOT IN (0, count(*))"
        return F.expr(
            f"CASE WHEN {partly_null} OR min({name}) < max({name}) THEN '{name}' END"
        )

    return (
        nullify_non_finite_readings(
            lookup_join(keyed_samples, duplicate_keys, SAMPLE_KEY, "left_semi")
        )
        .groupBy(*SAMPLE_COLUMNS)
        .count()
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.array_compact(F.array(*map(name_if_differing, non_key_columns))).alias(
                "differing_columns"
            ),
        )
    )


def sensor_drift(
    history: DataFrame, uploads: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure drift between uploads and history with the exact Kolmogorov-Smirnov distance.

    The distance is 0 for equal distributions, 1 for disjoint ones and null if a side has no values.
    """

    def unpivot_readings(samples: DataFrame, is_upload: bool) -> DataFrame:
        return _unpivot_values(samples, columns).withColumn(
            "is_upload", F.lit(is_upload)
        )

    def weighted_mean(count_column: str) -> Column:
        return F.try_divide(
            F.sum(F.col("value") * F.col(count_column)), F.sum(count_column)
        )

    value_counts = checkpoint(
        unpivot_readings(history, False)
        .union(unpivot_readings(uploads, True))
        .where(finite("value").isNotNull())
        .groupBy("place", "value")
        .agg(
            F.count_if(~F.col("is_upload")).alias("old"),
            F.count_if("is_upload").alias("new"),
        )
    )
    cdf_diff = F.try_divide("old_so_far", "all_old") - F.try_divide(
        "new_so_far", "all_new"
    )
    stats = (
        SkewAwareGroups.of(value_counts, ["place"])
        .order_by("value")
        .with_running_totals(old_so_far=F.col("old"), new_so_far=F.col("new"))
        .with_aggregates(all_old=F.sum("old"), all_new=F.sum("new"))
        .agg(
            history_values=F.sum("old"),
            upload_values=F.sum("new"),
            history_mean=weighted_mean("old"),
            upload_mean=weighted_mean("new"),
            ks_distance=F.max(F.abs(cdf_diff)),
        )
    )
    return _attach_column_names(stats, columns, ["history_values", "upload_values"])


def upload_lateness(uploads: DataFrame, late_h: float = 48.0) -> DataFrame:
    """Summarise the delay from event time to ingestion time, per UTC ingestion date.

    A delay is negative if the logger's clock runs ahead, and null if the row has no event time.
    """
    delay_h = (ingestion_time_ms() - event_time_ms()) / HOUR_MS
    delays = uploads.select(
        ingestion_date().alias("landed_on"), "file_name", delay_h.alias("delay_h")
    )
    daily_stats = delays.groupBy("landed_on").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("delay_h")).alias("undated_rows"),
        F.count_if(F.col("delay_h") > late_h).alias("late_rows"),
        F.max("delay_h").alias("max_delay_h"),
    )
    near_median = distribution_near_quantile(delays, ["landed_on"], "delay_h", 50)
    return daily_stats.join(
        near_median.agg(median_delay_h=median("delay_h")), "landed_on", "left"
    ).select(
        "landed_on",
        "files",
        "row_count",
        "undated_rows",
        "late_rows",
        "median_delay_h",
        "max_delay_h",
    )


def map_match_quality(samples: DataFrame, far_m: float = 50.0) -> DataFrame:
    """Summarise offsets between GPS and map-matched positions, by match type and road class."""
    raw_columns = ("latitude", "longitude")
    matched_columns = ("matched_latitude", "matched_longitude")
    both_valid = is_valid_position(*raw_columns) & is_valid_position(*matched_columns)
    offset_m = F.when(both_valid, 1000 * haversine_km(*raw_columns, *matched_columns))
    # A struct key makes the join null-safe for a missing match type or road class.
    group_key = F.struct(
        *(finite(name).alias(name) for name in ("match_type", "speed_limit_class"))
    )
    offsets = samples.select(group_key.alias("kind"), offset_m.alias("offset_m"))
    stats = offsets.groupBy("kind").agg(
        F.count("*").alias("samples"),
        F.count("offset_m").alias("compared"),
        F.avg("offset_m").alias("mean_offset_m"),
        F.count_if(F.col("offset_m") > far_m).alias("far_rows"),
    )
    near_p95 = distribution_near_quantile(offsets, ["kind"], "offset_m", 95)
    return stats.join(
        near_p95.agg(p95_offset_m=quantile("offset_m", 95)), "kind", "left"
    ).select(
        "kind.*", "samples", "compared", "mean_offset_m", "p95_offset_m", "far_rows"
    )
