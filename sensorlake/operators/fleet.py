"""Fleet-wide metrics: the dashboard summary, its rollup and the vehicle scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import week_no
from sensorlake.functions.engine import estimated_fuel_l, is_moving
from sensorlake.functions.numeric import round_half_up, fraction_where
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.parameters import HIGH_RPM, SPEEDING_KMH, validate_threshold
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join


def _dashboard_totals(
    samples: DataFrame, threshold: float, *extra_keys: str
) -> DataFrame:
    """Pre-aggregate additive totals per drive, so distinct counts run over drives, not samples."""
    return samples.groupBy(*DRIVE_KEY, *extra_keys).agg(
        F.count("*").alias("samples"),
        F.count_if(is_above("speed_kmh", threshold)).alias("speeding"),
        F.sum(finite("speed_kmh")).alias("speed_sum"),
        F.count(finite("speed_kmh")).alias("speeds"),
        estimated_fuel_l().alias("fuel_l"),
    )


def fleet_summary(samples: DataFrame, threshold: float = SPEEDING_KMH) -> DataFrame:
    """Return one dashboard row: vehicles, trips, mean speed, fuel and the top speeding vehicle.

    Grouping sets aggregate the drives by vehicle and by trip number in a single scan. The rows
    grouped by trip number are used only for ``total_trips``.
    """
    validate_threshold(threshold)
    is_vehicle_row = F.grouping("veh_id") == 0
    metric_cols = ("speeding", "speed_sum", "speeds", "fuel_l")
    speeding_sort_key = F.when(
        F.col("veh_id").isNotNull() & (F.col("speeding") > 0),
        F.struct((-F.col("speeding")).alias("most_first"), "veh_id", "speeding"),
    )
    return (
        _dashboard_totals(samples, threshold)
        .groupingSets([["veh_id"], ["trip"]], *DRIVE_KEY)
        .agg(*(F.when(is_vehicle_row, F.sum(name)).alias(name) for name in metric_cols))
        .agg(
            F.count("veh_id").alias("total_vehicles"),
            F.count("trip").alias("total_trips"),
            round_half_up(F.try_divide(F.sum("speed_sum"), F.sum("speeds")), 2).alias(
                "avg_speed"
            ),
            round_half_up(F.sum("fuel_l"), 4).alias("total_fuel_estimated"),
            F.min(speeding_sort_key)["veh_id"].alias("top_speeding_veh_id"),
            F.min(speeding_sort_key)["speeding"].alias("top_speeding_events"),
        )
    )


def fleet_rollup(samples: DataFrame, threshold: float = SPEEDING_KMH) -> DataFrame:
    """Aggregate dashboard metrics by vehicle and week, with subtotals for each and a grand total.

    ``grain`` distinguishes subtotal rows from groups whose vehicle or day is null in the data.
    """
    validate_threshold(threshold)
    grains = F.lit(["vehicle_week", "vehicle", "week", "fleet"])
    cube = (
        _dashboard_totals(
            samples.withColumn("week_no", week_no()), threshold, "week_no"
        )
        .withColumn("vehicle", F.col("veh_id"))
        .cube("veh_id", "week_no")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("samples").alias("samples"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.count_distinct("trip").alias("trips"),
            F.sum("speeding").alias("speeding_samples"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
            F.sum("fuel_l").alias("fuel_l"),
        )
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))


def vehicle_scorecard(samples: DataFrame) -> DataFrame:
    """Rank all vehicles by the share of their moving samples that are speeding or at high rpm.

    Ties get the same ``risk_rank``; ``versus_fleet`` is the ratio to the fleet-wide share.
    """
    is_speeding = is_above("speed_kmh", SPEEDING_KMH)
    is_high_rpm = is_above("engine_rpm", HIGH_RPM)
    is_over_limit = is_above("speed_limit_kmh", 0) & (
        F.col("speed_kmh") > F.col("speed_limit_kmh")
    )
    is_risky = is_speeding | is_high_rpm | is_over_limit
    vehicles = checkpoint(
        samples.where(all_present("veh_id") & is_moving())
        .groupBy("veh_id")
        .agg(
            F.count("*").alias("moving_samples"),
            fraction_where(is_speeding).alias("speeding_share"),
            fraction_where(is_high_rpm).alias("high_rpm_share"),
            fraction_where(is_over_limit).alias("over_limit_share"),
            fraction_where(is_risky).alias("risk_share"),
            F.count_if(is_risky).alias("risky_samples"),
            F.lit("fleet").alias("league"),
        )
    )
    risk_ranks = (
        SkewAwareGroups.of(vehicles, ["league"])
        .collapse(
            "risk_share",
            tied=F.count("*"),
            risky=F.sum("risky_samples"),
            moving=F.sum("moving_samples"),
        )
        .order_by("risk_share")
        .with_running_totals(no_riskier=F.col("tied"))
        .with_aggregates(
            fleet_vehicles=F.sum("tied"),
            fleet_risky=F.sum("risky"),
            fleet_moving=F.sum("moving"),
        )
        .rows()
        .select(
            "risk_share",
            (F.col("fleet_vehicles") - F.col("no_riskier") + 1).alias("risk_rank"),
            (F.col("fleet_risky") / F.col("fleet_moving")).alias("fleet_share"),
        )
    )
    scores = vehicles.drop("risky_samples", "league")
    versus_fleet = F.try_divide("risk_share", "fleet_share").alias("versus_fleet")
    ranked = lookup_join(scores, risk_ranks, ["risk_share"])
    return ranked.select(*scores.columns, "risk_rank", versus_fleet)
