"""Air flow regression on engine work, for imputing missing readings and checking vehicle sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH
from sensorlake.functions.numeric import clamp
from sensorlake.functions.readings import (
    is_above,
    is_at_least,
    null_if_negative,
    null_if_out_of_range,
    all_present,
)
from sensorlake.models.linear import fit_robust_regression
from sensorlake.skew.joins import lookup_join

# Prior strength: grams of air intake at which a vehicle's scale has the same weight as the fleet's.
_PRIOR_AIR_G = 200.0
# Outliers are capped at this multiple of the fleet prediction, which no real engine reaches.
_MAX_SCALE = 4


def _filter_valid_air_flow(samples: DataFrame) -> DataFrame:
    return samples.where(is_above("engine_rpm", 0) & is_at_least("maf_g_sec", 0))


def impute_air_flow(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return measured, predicted and imputed air flow for uploaded samples with a running engine.

    A fleet-wide regression on rpm times load, or on motion features where load is missing, is
    scaled per vehicle to account for engine size. Both are fitted on the history only.
    """
    rpm = null_if_out_of_range("engine_rpm", 0, 20_000)
    speed = null_if_out_of_range("speed_kmh", 0, MAX_PLAUSIBLE_KMH)
    engine_work = rpm * null_if_out_of_range("absolute_load_pct", 0, 500)
    motion_features = (
        F.lit(1.0),
        rpm,
        speed,
        rpm * speed,
        speed * null_if_out_of_range("gradient", -1, 1),
    )
    features = [
        engine_work,
        *(F.when(engine_work.isNull(), feature) for feature in motion_features),
    ]
    training_df = _filter_valid_air_flow(history)
    fleet_prediction = F.greatest(
        fit_robust_regression(training_df, F.col("maf_g_sec"), features), F.lit(0.0)
    )

    capped_air_flow = F.least(F.col("maf_g_sec"), _MAX_SCALE * (fleet_prediction + 1))
    scale = (F.sum(capped_air_flow) + _PRIOR_AIR_G) / (
        F.sum(fleet_prediction) + _PRIOR_AIR_G
    )
    vehicle_scales = training_df.groupBy("veh_id").agg(F.round(scale, 6).alias("scale"))
    running_samples = uploads.where(is_above("engine_rpm", 0)).select(
        "file_name",
        "line_no",
        "veh_id",
        null_if_negative("maf_g_sec").alias("measured"),
        fleet_prediction.alias("typical"),
    )
    return (
        lookup_join(running_samples, vehicle_scales, ["veh_id"], "left")
        .withColumn("predicted", F.col("typical") * F.coalesce("scale", F.lit(1.0)))
        .withColumn("filled", F.coalesce("measured", "predicted"))
        .select("file_name", "line_no", "measured", "predicted", "filled")
    )


def fit_vehicle_airflow(samples: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a least-squares regression of air flow on rpm times load for each vehicle.

    The slope reflects engine size, and a poor fit indicates a faulty sensor.
    """
    engine_work = F.col("engine_rpm") * F.col("absolute_load_pct") / 100
    air_flow = F.col("maf_g_sec")
    return (
        _filter_valid_air_flow(samples)
        .where(all_present("veh_id", "absolute_load_pct"))
        .groupBy("veh_id")
        .agg(
            F.count("*").alias("samples"),
            F.regr_slope(air_flow, engine_work).alias("slope"),
            F.regr_intercept(air_flow, engine_work).alias("intercept"),
            clamp(F.regr_r2(air_flow, engine_work), 0.0, 1.0).alias("r_squared"),
            (
                (F.min(engine_work) < F.max(engine_work))
                & (F.min(air_flow) < F.max(air_flow))
            ).alias("varies"),
        )
        .where((F.col("samples") >= min_samples) & F.col("varies"))
        .drop("varies")
    )
