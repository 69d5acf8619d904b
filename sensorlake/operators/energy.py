"""Fuel, battery and climate control energy metrics, based on actual sampling intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import HOUR_MS, SECOND_MS, event_time_ms
from sensorlake.functions.engine import (
    MAX_PLAUSIBLE_KMH,
    SAMPLE_INTERVAL_S,
    fuel_litres,
    classify_powertrain,
)
from sensorlake.functions.geo import km_from_previous, kmh_from_previous
from sensorlake.functions.numeric import bin_lower_bound, fraction_where
from sensorlake.functions.readings import (
    is_above,
    is_at_least,
    finite,
    null_if_negative,
    all_present,
)
from sensorlake.operators.drives import (
    min_valid_position,
    drive_points,
    is_within_max_gap,
    logged_seconds,
)
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups

SECONDS_PER_HOUR = HOUR_MS // SECOND_MS
JOULES_PER_KWH = 3_600_000


def fuel_economy(samples: DataFrame, min_distance_km: float = 0.1) -> DataFrame:
    """Compute litres per 100 km per drive from air flow and GPS distance over the same intervals.

    Dropouts, GPS jumps and intervals without air flow are excluded from both fuel and distance.
    """
    distance_km = F.sum(km_from_previous())
    fuel_l = fuel_litres(F.sum(F.col("prev.air_flow") * logged_seconds()))
    return (
        drive_points(
            samples,
            **min_valid_position(),
            air_flow=F.max(null_if_negative("maf_g_sec")),
        )
        .where(F.col("latitude").isNotNull())
        .with_previous("timestamp_ms", "latitude", "longitude", "air_flow")
        .where(is_within_max_gap() & F.col("prev.air_flow").isNotNull())
        .where(kmh_from_previous() <= MAX_PLAUSIBLE_KMH)
        .agg(
            steps=F.count("*"),
            distance_km=distance_km,
            fuel_l=fuel_l,
            l_per_100km=F.when(
                distance_km >= min_distance_km, 100 * fuel_l / distance_km
            ),
        )
    )


def measured_fuel(samples: DataFrame) -> DataFrame:
    """Compute fuel per vehicle from assumed 1 s intervals, actual intervals and the reported rate.

    A point's duration is the time to the next point, or zero before a dropout or the drive's end.
    """

    def integrate_over_time(col_name: str) -> Column:
        total = F.sum(F.col("prev")[col_name] * logged_seconds())
        return F.when(F.count(col_name) > 0, F.coalesce(total, F.lit(0.0)))

    points = drive_points(
        samples,
        air_flow=F.max(null_if_negative("maf_g_sec")),
        fuel_rate=F.max(null_if_negative("fuel_rate_l_hr")),
    )
    return (
        points.with_previous("timestamp_ms", "air_flow", "fuel_rate")
        .rows()
        .groupBy("veh_id")
        .agg(
            F.sum(logged_seconds()).alias("logged_s"),
            fuel_litres(F.sum("air_flow") * SAMPLE_INTERVAL_S).alias("assumed_fuel_l"),
            fuel_litres(integrate_over_time("air_flow")).alias("timed_fuel_l"),
            (integrate_over_time("fuel_rate") / SECONDS_PER_HOUR).alias(
                "reported_fuel_l"
            ),
        )
    )


def battery_energy(samples: DataFrame) -> DataFrame:
    """Compute energy drawn and recovered for each drive with high-voltage battery readings.

    Power is current times voltage, is negative while discharging, and is assumed constant until
    the next point.
    """

    def integrate_kwh(watts: Column) -> Column:
        return F.sum(F.greatest(watts, F.lit(0.0)) * logged_seconds()) / JOULES_PER_KWH

    drawn = integrate_kwh(-F.col("prev.watts"))
    recovered = integrate_kwh(F.col("prev.watts"))
    points = drive_points(
        samples.where(all_present("hv_battery_current_a", "hv_battery_voltage_v")),
        watts=F.min(F.col("hv_battery_current_a") * F.col("hv_battery_voltage_v")),
    )
    return points.with_previous("timestamp_ms", "watts").agg(
        points=F.count("*"),
        drawn_kwh=drawn,
        recovered_kwh=recovered,
        recovery_ratio=F.try_divide(recovered, drawn),
    )


def charging_stops(samples: DataFrame, min_gain_pct: float = 5.0) -> DataFrame:
    """Infer charging stops from an increase in state of charge between consecutive drives.

    Drives that overlap in time, as happens when vehicles share an id, produce no stop.
    """
    state = F.struct(
        event_time_ms().alias("clock"), F.col("hv_battery_soc_pct").alias("charge")
    )
    drives = checkpoint(
        samples.where(all_present(*SAMPLE_KEY, "day_num", "hv_battery_soc_pct"))
        .groupBy(*DRIVE_KEY)
        .agg(F.min(state).alias("start"), F.max(state).alias("end"))
        .withColumn("start_clock", F.col("start.clock"))
    )
    before, after = F.col("prev.end"), F.col("start")
    return (
        SkewAwareGroups.of(drives, ["veh_id"])
        .order_by("start_clock", "trip")
        .with_previous("trip", "end")
        .rows()
        .where(
            (after.clock > before.clock)
            & (after.charge - before.charge >= min_gain_pct)
        )
        .select(
            *DRIVE_KEY,
            F.col("prev.trip").alias("prev_trip"),
            before.charge.alias("soc_before"),
            after.charge.alias("soc_after"),
            ((after.clock - before.clock) / HOUR_MS).alias("parked_h"),
        )
    )


def climate_load(samples: DataFrame, band_c: int = 5) -> DataFrame:
    """Compute mean cooling and heating power per outside temperature band.

    Hybrids report cooling in watts and electric cars in kilowatts; both are normalized to watts.
    """
    cooling_w = F.coalesce(finite("ac_power_w"), 1000 * finite("ac_power_kw"))
    heating_w = finite("heater_power_w")
    return (
        samples.where(
            all_present("outside_air_temp_c")
            & F.coalesce(cooling_w, heating_w).isNotNull()
        )
        .groupBy(
            bin_lower_bound(F.col("outside_air_temp_c"), band_c).alias("temp_band_c")
        )
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("veh_id").alias("vehicles"),
            F.avg(cooling_w).alias("avg_cooling_w"),
            F.avg(heating_w).alias("avg_heating_w"),
            fraction_where((cooling_w > 0) | (heating_w > 0)).alias("active_share"),
        )
    )


def energy_by_speed_and_slope(
    samples: DataFrame, band_kmh: int = 10, flat_gradient: float = 0.01
) -> DataFrame:
    """Compute mean energy per sample by powertrain, speed band and slope.

    Invalid rows still help identify the powertrain, so they stay in a null group until the vehicle
    is classified. Pre-aggregating by vehicle, band and slope allows a single scan with no join.
    """
    is_valid = all_present("gradient", "energy_consumption") & is_at_least(
        "speed_kmh", 0
    )
    band = bin_lower_bound(F.col("speed_kmh"), band_kmh)
    slope = (
        F.when(F.col("gradient") > flat_gradient, "up")
        .when(F.col("gradient") < -flat_gradient, "down")
        .otherwise("flat")
    )
    vehicle_window = Window.partitionBy("veh_id")
    powertrain = classify_powertrain(
        F.max("has_engine").over(vehicle_window),
        F.max("has_battery").over(vehicle_window),
    )
    return (
        samples.where(all_present("veh_id"))
        .withColumns(
            {"speed_band_kmh": F.when(is_valid, band), "slope": F.when(is_valid, slope)}
        )
        .groupBy("veh_id", "speed_band_kmh", "slope")
        .agg(
            F.count("*").alias("samples"),
            F.sum("energy_consumption").alias("energy"),
            F.count_if(F.col("energy_consumption") < 0).alias("recovering"),
            F.bool_or(is_above("engine_rpm", 0)).alias("has_engine"),
            F.bool_or(all_present("hv_battery_soc_pct")).alias("has_battery"),
        )
        .withColumn("powertrain", powertrain)
        .where(F.col("slope").isNotNull())
        .groupBy("powertrain", "speed_band_kmh", "slope")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("energy") / F.sum("samples")).alias("avg_energy"),
            (F.sum("recovering") / F.sum("samples")).alias("recovering_share"),
        )
    )
