"""Plans that train models on the history and apply them to the uploads or the history itself."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.models import (
    airflow,
    energy,
    forecast,
    gears,
    map_matching,
    outliers,
    risk,
    styles,
)
from sensorlake.sources.tables import read_history, read_uploads


def energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the energy consumption of uploaded samples from their other sensor readings."""
    return energy.predict_energy(
        read_history(spark, data_dir), read_uploads(spark, data_dir)
    )


def maf_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing mass air flow (MAF) readings in the uploaded samples."""
    return airflow.impute_air_flow(
        read_history(spark, data_dir), read_uploads(spark, data_dir)
    )


def vehicle_airflow_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-vehicle linear regression of air flow on engine work to detect faulty sensors."""
    return airflow.fit_vehicle_airflow(read_history(spark, data_dir))


def engine_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect uploaded samples that are multivariate outliers in speed, RPM and air flow."""
    return outliers.engine_outliers(
        read_history(spark, data_dir), read_uploads(spark, data_dir)
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each drive to one of four driving style clusters."""
    return styles.driving_style_clusters(read_history(spark, data_dir))


def speeding_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the speeding risk of each newly uploaded drive."""
    return risk.speeding_risk(
        read_history(spark, data_dir), read_uploads(spark, data_dir)
    )


def gear_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's gear ratios from its speed and RPM."""
    return gears.estimate_gear_ratios(read_history(spark, data_dir))


def gear_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the gear of each sample and flag high RPM caused by late shifting."""
    return gears.label_gears(read_history(spark, data_dir))


def fuel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vehicle's fuel consumption for the next seven days."""
    return forecast.forecast_fuel_demand(read_history(spark, data_dir))


def fuel_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fuel forecast against actual consumption in the last week of the history."""
    return forecast.backtest_fuel_forecast(read_history(spark, data_dir))


def route_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match the GPS fixes that have no matched road position."""
    return map_matching.match_to_roads(read_history(spark, data_dir))
