"""Time series helpers for jobs that compare consecutive samples within a drive.

Loggers emit duplicate rows and timestamps, so each drive is first deduplicated into *points*, one
per timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import SECOND_MS, ms_from_previous
from sensorlake.functions.geo import is_valid_position
from sensorlake.functions.readings import is_at_least, all_present
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY
from sensorlake.skew.groups import SkewAwareGroups

# A longer gap between points is a logging dropout; no values are inferred for that interval.
MAX_GAP_MS = 10_000


def drive_points(samples: DataFrame, **aggregations: Column) -> SkewAwareGroups:
    """Merge samples into one point per drive and timestamp with ``aggregations``, in time order."""
    drives = SkewAwareGroups.of(samples.where(all_present(*SAMPLE_KEY)), DRIVE_KEY)
    return drives.collapse("timestamp_ms", **aggregations).order_by("timestamp_ms")


def speed_points(samples: DataFrame) -> SkewAwareGroups:
    """Return points with the maximum non-negative ``speed_kmh`` per timestamp."""
    return drive_points(
        samples.where(is_at_least("speed_kmh", 0)), speed_kmh=F.max("speed_kmh")
    )


def min_valid_position() -> dict[str, Column]:
    """Return aggregations that select a group's minimum valid position, or null if it has none."""
    min_position = F.min(F.when(is_valid_position(), F.struct("latitude", "longitude")))
    return {
        "latitude": min_position["latitude"],
        "longitude": min_position["longitude"],
    }


def gps_fixes(samples: DataFrame, **aggregations: Column) -> SkewAwareGroups:
    """Return points built only from samples with a valid ``latitude`` and ``longitude``."""
    return drive_points(
        samples.where(is_valid_position()), **min_valid_position(), **aggregations
    )


def is_within_max_gap() -> Column:
    """Return whether a point is within ``MAX_GAP_MS`` of the point in its ``prev`` struct."""
    return ms_from_previous() <= MAX_GAP_MS


def logged_seconds() -> Column:
    """Return the seconds elapsed since the ``prev`` point, or 0 across a dropout."""
    return F.when(is_within_max_gap(), ms_from_previous() / SECOND_MS).otherwise(0.0)


def find_episodes(
    points: SkewAwareGroups, inside: Column, continues: Column, **aggregations: Column
) -> DataFrame:
    """Group consecutive points matching ``inside`` into episodes, numbered per drive in time order.

    ``continues`` is true when a matching point belongs to the same episode as its ``prev`` point.
    """
    episode_start_flag = F.when(continues, 0).otherwise(1)
    return (
        points.where(inside)
        .with_running_totals(episode_no=episode_start_flag)
        .collapse(
            "episode_no",
            start_ms=F.min("timestamp_ms"),
            end_ms=F.max("timestamp_ms"),
            points=F.count("*"),
            **aggregations,
        )
        .rows()
    )
