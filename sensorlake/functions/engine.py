"""Engine expressions: fuel estimation, anomaly rules and powertrain classification."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.readings import is_above, null_if_negative, all_present

# Petrol burns at 14.7 g of air per gram and weighs 740 g per litre. Samples are assumed to be 1 s.
AIR_FUEL_RATIO = 14.7
FUEL_DENSITY_G_L = 740.0
SAMPLE_INTERVAL_S = 1.0

# Maximum plausible engine speed for a stationary vehicle.
STANDSTILL_RPM_LIMIT = 6000

# Speeds above this are sensor error codes, not measurements.
MAX_PLAUSIBLE_KMH = 250.0


def is_moving() -> Column:
    """Return whether the sample has a speed above 0."""
    return is_above("speed_kmh", 0)


def fuel_litres(air_grams: Column) -> Column:
    """Convert intake air mass in grams to litres of fuel consumed."""
    return air_grams / AIR_FUEL_RATIO / FUEL_DENSITY_G_L


def estimated_fuel_l(where: Column | None = None) -> Column:
    """Sum fuel use in litres, assuming one second per sample; null without air flow readings."""
    air_flow = null_if_negative("maf_g_sec")
    filtered_air_flow = air_flow if where is None else F.when(where, air_flow)
    return fuel_litres(F.sum(filtered_air_flow) * SAMPLE_INTERVAL_S)


def anomaly_rules() -> dict[str, Column]:
    """Return the predicates that flag physically implausible samples, keyed by metric name."""
    is_stationary = F.col("speed_kmh") == 0
    return {
        "a_high_rpm_stopped": is_stationary
        & is_above("engine_rpm", STANDSTILL_RPM_LIMIT),
        "a_speed_without_rpm": is_moving() & ~all_present("engine_rpm"),
        "a_speed_with_zero_rpm": is_moving() & (F.col("engine_rpm") == 0),
        "a_missing_maf": ~all_present("maf_g_sec"),
    }


def is_anomalous() -> Column:
    """Return whether the sample violates any anomaly rule."""
    return reduce(operator.or_, anomaly_rules().values())


def count_rule_violations() -> Column:
    """Count the anomaly rules that the sample violates."""
    return reduce(
        operator.add,
        (F.when(rule, 1).otherwise(0) for rule in anomaly_rules().values()),
    )


def classify_powertrain(has_engine: Column, has_battery: Column) -> Column:
    """Classify a vehicle by whether it ever reported a running engine and a traction battery."""
    return (
        F.when(has_engine & has_battery, "hybrid")
        .when(has_engine, "combustion")
        .when(has_battery, "electric")
        .otherwise("unknown")
    )


def speed_limit_kmh() -> Column:
    """Return the directional speed limit, else the road's general limit; null if neither is set."""
    limit_cols = ("speed_limit_dir_kmh", "speed_limit_kmh")
    return F.coalesce(*(F.when(is_above(name, 0), F.col(name)) for name in limit_cols))
