"""Event-time and ingestion-time expressions, all independent of the session time zone.

``day_num`` is the trip start time in days since the fleet epoch (2024-01-01 00:00 UTC), and
``timestamp_ms`` is the offset from the trip start.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numeric import bin_index
from sensorlake.functions.readings import finite

EPOCH_UNIX_MS = 1_704_067_200_000
SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DAYS_PER_WEEK = 7


def day_no() -> Column:
    """Return the index of the day on which the sample's trip started."""
    return bin_index(F.col("day_num"), 1)


def week_no() -> Column:
    """Return the index of the week in which the sample's trip started."""
    return bin_index(F.col("day_num"), DAYS_PER_WEEK)


def event_time_ms() -> Column:
    """Return the sample's event time in milliseconds since the fleet epoch."""
    return finite("day_num") * DAY_MS + finite("timestamp_ms")


def rounded_event_time_ms() -> Column:
    """Return ``event_time_ms`` rounded half up to a bigint, or null on overflow."""
    return F.round(event_time_ms()).try_cast("bigint")


def to_timestamp(offset_ms: Column) -> Column:
    """Convert integer milliseconds since the fleet epoch to a timestamp."""
    return F.timestamp_millis(offset_ms + EPOCH_UNIX_MS)


def ingestion_time_ms() -> Column:
    """Return the upload's ingestion time in milliseconds since the fleet epoch."""
    return (F.unix_micros("landed_at") - EPOCH_UNIX_MS * 1000) / 1000


def ingestion_date() -> Column:
    """Return the upload's ingestion date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis("landed_at") / DAY_MS).cast("int")
    )


def ms_from_previous() -> Column:
    """Return the milliseconds elapsed since the row in the ``prev`` struct."""
    return F.col("timestamp_ms") - F.col("prev.timestamp_ms")
