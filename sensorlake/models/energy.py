"""Predict energy consumption from other sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH
from sensorlake.functions.readings import is_at_least, finite, null_if_out_of_range
from sensorlake.models.linear import fit_robust_regression
from sensorlake.operators.cleaning import is_clean


def _power_features() -> list[Column]:
    """Return features linear in power, with fallbacks that apply only where better ones are null."""
    air_flow = null_if_out_of_range("maf_g_sec", 0, 1000)
    fuel_rate = F.when(
        air_flow.isNull(), null_if_out_of_range("fuel_rate_l_hr", 0, 500)
    )
    rpm = null_if_out_of_range("engine_rpm", 0, 20_000)
    engine_work = F.when(
        F.coalesce(air_flow, fuel_rate).isNull(),
        rpm * null_if_out_of_range("absolute_load_pct", 0, 500),
    )
    current = null_if_out_of_range("hv_battery_current_a", -2000, 2000)
    battery_power = current * null_if_out_of_range("hv_battery_voltage_v", 0, 2000)
    speed = null_if_out_of_range("speed_kmh", 0, MAX_PLAUSIBLE_KMH)
    climb_rate = speed * null_if_out_of_range("gradient", -1, 1)
    needs_fallback = F.coalesce(air_flow, fuel_rate, engine_work).isNull() & (
        battery_power.isNull() | (rpm > 0)
    )
    motion_features = (F.lit(1.0), rpm, speed, speed * speed * speed, climb_rate)
    return [
        air_flow,
        fuel_rate,
        engine_work,
        battery_power,
        *(F.when(needs_fallback, feature) for feature in motion_features),
    ]


def predict_energy(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` energy of each uploaded sample with a valid speed.

    The model sums engine and battery power and is fitted on the history only. Rows that cleaning
    would drop for a missing energy reading also get a prediction.
    """
    energy = finite("energy_consumption")
    predicted = fit_robust_regression(
        history.where(is_clean()), energy, _power_features()
    )
    return uploads.where(is_at_least("speed_kmh", 0)).select(
        "file_name", "line_no", energy.alias("actual"), predicted.alias("predicted")
    )
