"""Data quality rules applied to samples before storage, shared by batch and streaming ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import (
    is_at_least,
    all_present,
    nullify_non_finite_readings,
)
from sensorlake.schema import HEADER_TO_COLUMN


def normalize_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename known raw headers to their schema column names, leaving other columns unchanged."""
    return raw_df.withColumnsRenamed(HEADER_TO_COLUMN)


def is_clean() -> Column:
    """Return whether the sample has an energy value and a non-negative speed."""
    return all_present("energy_consumption") & is_at_least("speed_kmh", 0)


def rejection_reason(energy: Column, speed: Column) -> Column:
    """Return the reason a sample is rejected, or null if valid. Inputs must be finite or null."""
    return (
        F.when(energy.isNull(), "no_energy")
        .when(speed.isNull(), "no_speed")
        .when(speed < 0, "negative_speed")
    )


def clean(samples: DataFrame) -> DataFrame:
    """Drop invalid samples and replace NaN and infinite readings with null."""
    return nullify_non_finite_readings(samples.where(is_clean()))
