"""Source selection for reports: the cleaned store if non-empty, else raw history, never both."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.selection import filter_samples
from sensorlake.schema import SAMPLE_COLUMNS
from sensorlake.sources.folders import HadoopPath
from sensorlake.sources.raw_csv import read_raw
from sensorlake.sources.store import SampleStore


class NoDataAvailable(RuntimeError):
    """Raised when the store is empty and there is no raw history."""


def choose_source(
    spark: SparkSession, store_path: str, raw_history_path: str | None = None
) -> Literal["store", "raw"]:
    """Choose a source by its current contents. A corrupt store raises instead of falling back."""
    if not SampleStore(spark, store_path).is_empty():
        return "store"
    if raw_history_path is not None and HadoopPath(spark, raw_history_path).exists():
        return "raw"
    raise NoDataAvailable(
        f"No data available: {store_path} is empty and there is no raw history"
    )


def read_samples(
    spark: SparkSession,
    store_path: str,
    raw_history_path: str | None = None,
    day_min: float | None = None,
    day_max: float | None = None,
) -> DataFrame:
    """Read samples within the day bounds from the chosen source. Both yield the same schema."""
    if choose_source(spark, store_path, raw_history_path) == "store":
        return SampleStore(spark, store_path).samples(day_min, day_max)
    samples_df = read_raw(spark, raw_history_path).select(*SAMPLE_COLUMNS)
    return filter_samples(samples_df, day_min=day_min, day_max=day_max)
