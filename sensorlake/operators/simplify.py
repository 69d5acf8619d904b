"""Simplify GPS tracks for map display with the Douglas-Peucker algorithm.

The algorithm recursively splits a track at the fix farthest from the segment between its endpoints.
Tracks that fit in one task are simplified in a UDF. Longer tracks are first split with Spark
aggregations that use the same arithmetic, so both code paths produce the same result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import METRES_PER_DEGREE
from sensorlake.functions.numeric import clamp
from sensorlake.operators.drives import gps_fixes
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import (
    checkpoint,
    checkpoint_and_aggregate,
    register_pickle_by_value,
)
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

MAX_FIXES_PER_TASK = 2**18


def _squared_distances(
    x: np.ndarray, y: np.ndarray, *indices: np.ndarray
) -> np.ndarray:
    """Return squared point-to-segment distances, given index arrays for point, start and end."""
    point, start, end = indices
    px = x[point] - x[start]
    py = y[point] - y[start]
    dx = x[end] - x[start]
    dy = y[end] - y[start]
    length_sq = dx * dx + dy * dy
    projection = np.divide(
        px * dx + py * dy, length_sq, out=np.zeros_like(px), where=length_sq > 0
    ).clip(0, 1)
    offset_x = px - projection * dx
    offset_y = py - projection * dy
    return offset_x * offset_x + offset_y * offset_y


def _squared_distance_expr() -> Column:
    """Return the squared distance from a row's ``point`` to its ``start``-``end`` segment."""
    px, py, dx, dy = (
        F.col(name)[axis] - F.col("start")[axis]
        for name in ("point", "end")
        for axis in "xy"
    )
    projection = F.coalesce(
        clamp(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), 0, 1), F.lit(0.0)
    )
    offset_x = px - projection * dx
    offset_y = py - projection * dy
    return offset_x * offset_x + offset_y * offset_y


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance_sq: float
) -> np.ndarray:
    """Return a mask of fixes to keep, vectorised over concatenated tracks delimited by ``offsets``.

    Distance ties go to the fix with the most central index, which keeps repeated laps cheap.
    """
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        segment = np.searchsorted(anchors, pending)
        start = anchors[segment - 1]
        end = anchors[segment]
        distance_sq = _squared_distances(x, y, pending, start, end)
        max_distance_sq = np.zeros(len(anchors))
        np.maximum.at(max_distance_sq, segment, distance_sq)
        needs_split = max_distance_sq[segment] > tolerance_sq
        farthest = np.flatnonzero(
            needs_split & (distance_sq == max_distance_sq[segment])
        )
        midpoint_offset = np.abs(2 * pending - start - end)[farthest]
        farthest = farthest[np.argsort(midpoint_offset, kind="stable")]
        _, first_per_segment = np.unique(segment[farthest], return_index=True)
        keep_mask[pending[farthest[first_per_segment]]] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _split_long_segments(
    points: DataFrame, tolerance_sq: float, task_fixes: int
) -> DataFrame:
    """Assign points to segments (``start``, ``end``) that hold at most ``task_fixes`` points.

    A split point belongs to the segment that it starts, not to the one that it ends.
    """
    segment_key = [*DRIVE_KEY, "start", "end"]
    point_no, start_no, end_no, split_no = (
        F.col(f"{c}.fix_no") for c in ("point", "start", "end", "split")
    )
    endpoints = points.groupBy(*DRIVE_KEY).agg(
        F.min("point").alias("start"), F.max("point").alias("end")
    )
    points = lookup_join(points, endpoints, DRIVE_KEY)
    is_long = end_no - start_no >= task_fixes
    finished_dfs = []
    while True:
        points, any_long = checkpoint_and_aggregate(points, F.bool_or(is_long))
        finished_dfs.append(points.where(~is_long))
        if not any_long:
            return reduce(DataFrame.unionByName, finished_dfs)
        priority = F.struct(
            _squared_distance_expr(),
            -F.abs(2 * point_no - start_no - end_no),
            -point_no,
        )
        splits = (
            points.where(is_long & (_squared_distance_expr() > tolerance_sq))
            .groupBy(*DRIVE_KEY, start_no.alias("first"))
            .agg(F.max_by("point", priority).alias("split"))
        )
        long_segments = points.where(is_long).withColumn("first", start_no)
        long_segments = lookup_join(
            long_segments, splits, [*DRIVE_KEY, "first"], "left"
        )
        finished_dfs.append(
            long_segments.where(split_no.isNull() & (point_no == start_no)).select(
                *segment_key, "point"
            )
        )
        points = long_segments.where(split_no.isNotNull()).select(
            *DRIVE_KEY,
            F.when(point_no >= split_no, F.col("split"))
            .otherwise(F.col("start"))
            .alias("start"),
            F.when(point_no < split_no, F.col("split"))
            .otherwise(F.col("end"))
            .alias("end"),
            "point",
        )


def route_simplify(
    samples: DataFrame, tolerance_m: float = 10.0, task_fixes: int = MAX_FIXES_PER_TASK
) -> DataFrame:
    """Return the timestamps of the fixes that approximate each drive to within ``tolerance_m``.

    Distances use an equirectangular projection that is true to scale at the drive's first latitude.
    """
    tolerance_sq = tolerance_m**2

    @F.arrow_udf("array<double>")
    def simplify_tracks(tracks: pa.Array) -> pa.Array:
        offsets = tracks.offsets.to_numpy() - tracks.offsets[0].as_py()
        _, timestamps, x, y = (field.to_numpy() for field in tracks.flatten().flatten())
        kept_indices = np.flatnonzero(_douglas_peucker(x, y, offsets, tolerance_sq))
        return pa.ListArray.from_arrays(
            np.searchsorted(kept_indices, offsets).astype("int32"),
            timestamps[kept_indices],
        )

    x = F.col("longitude") * METRES_PER_DEGREE * F.cos(F.radians("first_latitude"))
    y = F.col("latitude") * METRES_PER_DEGREE
    drives = (
        gps_fixes(samples)
        .with_running_totals(fix_no=F.lit(1))
        .with_aggregates(first_latitude=F.min_by("latitude", "timestamp_ms"))
        .with_columns(
            point=F.struct("fix_no", "timestamp_ms", x.alias("x"), y.alias("y"))
        )
    )
    track = F.sort_array(F.collect_list("point"))
    short_drives = drives.ordinary.groupBy(*DRIVE_KEY).agg(
        F.count("*").alias("fixes"), simplify_tracks(track).alias("kept_ms")
    )
    if drives.hot is None:
        return short_drives
    long_drives = (
        _split_long_segments(
            checkpoint(drives.hot.select(*DRIVE_KEY, "point")), tolerance_sq, task_fixes
        )
        .groupBy(*DRIVE_KEY, "start", "end")
        .agg(simplify_tracks(F.array_append(track, F.col("end"))).alias("kept_ms"))
        .groupBy(*DRIVE_KEY)
        .agg(
            F.max("end.fix_no").alias("fixes"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("kept_ms")))).alias(
                "kept_ms"
            ),
        )
    )
    return short_drives.unionByName(long_drives)
