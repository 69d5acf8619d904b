"""Predict the probability of speeding on a new drive from its roads and its vehicle's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH, speed_limit_kmh
from sensorlake.functions.numeric import clamp, alias_columns
from sensorlake.functions.readings import is_above, null_if_out_of_range, all_present
from sensorlake.models.linear import fit_logistic_regression
from sensorlake.parameters import SPEEDING_KMH, validate_threshold
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint, checkpoint_and_aggregate
from sensorlake.skew.joins import lookup_join

# Exposure features count a drive's samples with a speed limit above these fractions of the threshold.
_SPEED_LIMIT_RATIO_STEPS = (0.0, 0.7, 0.85, 1.0)
# Prior strength for smoothing per-vehicle statistics, as a number of average drives.
_PRIOR_DRIVES = 3


def _drive_features(samples: DataFrame, threshold: float) -> DataFrame:
    """Return per-drive speed limit features, the ``sped`` label and ``pace`` (max speed / max limit)."""
    speed_limit = clamp(speed_limit_kmh(), 1.0, MAX_PLAUSIBLE_KMH)
    speed_ratio = F.max(
        null_if_out_of_range("speed_kmh", 0, MAX_PLAUSIBLE_KMH)
    ) / F.max(speed_limit)
    exposure = (
        F.log1p(F.count_if(speed_limit > fraction * threshold))
        for fraction in _SPEED_LIMIT_RATIO_STEPS
    )
    return (
        samples.where(all_present(*DRIVE_KEY))
        .groupBy(*DRIVE_KEY)
        .agg(
            F.max(speed_limit).alias("top_limit"),
            F.array(F.log(F.count("*")), *exposure).alias("exposure"),
            (F.count_if(is_above("speed_kmh", threshold)) > 0).alias("sped"),
            clamp(speed_ratio, 0.5, 2.0).alias("pace"),
        )
    )


def _vehicle_stat_increments() -> dict[str, Column]:
    """Return expressions for one drive's contribution to its vehicle's statistics."""
    return {
        "drives": F.lit(1),
        "sped_drives": F.col("sped").cast("int"),
        "paced_drives": F.col("pace").isNotNull().cast("int"),
        "pace_sum": F.coalesce("pace", F.lit(0.0)),
    }


def speeding_risk(
    history: DataFrame, uploads: DataFrame, threshold: float = SPEEDING_KMH
) -> DataFrame:
    """Return the ``sped`` label and predicted ``risk`` for each uploaded drive not in the history.

    The prediction uses only the uploaded drive's vehicle, sample count and speed limits.
    Training uses leave-one-out vehicle statistics to avoid target leakage.
    """
    validate_threshold(threshold)
    increments = _vehicle_stat_increments()
    past_drives, fleet_rate = checkpoint_and_aggregate(
        _drive_features(history, threshold), F.avg(increments["sped_drives"])
    )
    vehicle_stats = past_drives.groupBy("veh_id").agg(
        *alias_columns(**{name: F.sum(expr) for name, expr in increments.items()})
    )
    leave_one_out_stats = {
        name: F.col(name) - expr for name, expr in increments.items()
    }
    training_df = checkpoint(
        lookup_join(past_drives, vehicle_stats, ["veh_id"]).withColumns(
            leave_one_out_stats
        )
    )

    def smoothed_mean(sum_column: str, count_column: str, prior: float) -> Column:
        return (F.col(sum_column) + _PRIOR_DRIVES * prior) / (
            F.col(count_column) + _PRIOR_DRIVES
        )

    mean_speed_ratio = smoothed_mean("pace_sum", "paced_drives", 1.0)
    features = [
        *(F.col("exposure")[i] for i in range(len(_SPEED_LIMIT_RATIO_STEPS) + 1)),
        smoothed_mean("sped_drives", "drives", fleet_rate or 0.0),
        mean_speed_ratio,
        F.tanh((mean_speed_ratio * F.col("top_limit") - threshold) / 10),
        F.col("top_limit").isNull().cast("double"),
    ]
    risk = fit_logistic_regression(training_df, F.col("sped"), features).alias("risk")
    new_drives = checkpoint(
        _drive_features(uploads, threshold).join(
            past_drives, list(DRIVE_KEY), "left_anti"
        )
    )
    scoring_df = lookup_join(new_drives, vehicle_stats, ["veh_id"], "left").fillna(
        0, list(increments)
    )
    return scoring_df.select(*DRIVE_KEY, "sped", risk)
