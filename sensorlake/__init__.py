"""Vehicle sensor analytics on Spark: streaming CSV ingestion, a Parquet store and fleet reports."""

from sensorlake.app import SensorLake
from sensorlake.session import build_session

__all__ = ["SensorLake", "build_session"]
