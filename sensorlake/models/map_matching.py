"""Map-match GPS fixes that lack a matched position to roads derived from the fleet's traces.

Roads are the polylines through all matched positions, sampled every few metres. For each segment
of consecutive unmatched fixes, the Viterbi algorithm selects road points that are close to the
fixes and whose spacing matches the distance driven (after Newson and Krumm, 2009). The matched
fixes before and after the segment anchor it to the rest of the route.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import ms_from_previous
from sensorlake.functions.engine import MAX_PLAUSIBLE_KMH
from sensorlake.functions.geo import (
    CELL_COLUMNS,
    METRES_PER_DEGREE,
    encode_cell,
    grid_cell,
    haversine_km,
    is_valid_position,
)
from sensorlake.functions.readings import null_if_out_of_range
from sensorlake.operators.drives import is_within_max_gap, gps_fixes
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY
from sensorlake.session import checkpoint, register_pickle_by_value, shuffle_partitions
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

RAW_POSITION_COLUMNS = ("latitude", "longitude")
MATCHED_POSITION_COLUMNS = ("matched_latitude", "matched_longitude")
_SEGMENT_KEY = (*DRIVE_KEY, "stretch")

# This spacing limits a grid block of about 100 m to roughly 600 road points.
_POINT_SPACING_M = 5.0
_BLOCKS_PER_DEGREE = 1_000
# Don't interpolate between matched positions further apart than this; the road may not be straight.
_MAX_TRACE_LENGTH_M = 80.0
# How often Viterbi decoding checks for converged steps. Affects memory use, never the result.
_CHECK_INTERVAL_FIXES = 256
_BATCH_ROWS = 10_000

_GPS_ERROR_M = 8.0
_STEP_ERROR_M = 3.0
_STEP_ERROR_RATIO = 0.2


def _group_gps_fixes(samples: DataFrame) -> SkewAwareGroups:
    matched_position = F.min(
        F.when(
            is_valid_position(*MATCHED_POSITION_COLUMNS),
            F.struct(*MATCHED_POSITION_COLUMNS),
        )
    )
    return gps_fixes(
        samples,
        **{name: matched_position[name] for name in MATCHED_POSITION_COLUMNS},
        unmatched=matched_position.isNull(),
        speed_kmh=F.max(null_if_out_of_range("speed_kmh", 0, MAX_PLAUSIBLE_KMH)),
    ).with_previous(
        "timestamp_ms",
        "speed_kmh",
        "unmatched",
        *RAW_POSITION_COLUMNS,
        *MATCHED_POSITION_COLUMNS,
    )


def _road_points_by_block(fixes: SkewAwareGroups) -> DataFrame:
    """Collect road points per grid block, interpolating between nearby consecutive matched fixes."""
    length_m = 1000 * haversine_km(
        *MATCHED_POSITION_COLUMNS,
        *(f"prev.{name}" for name in MATCHED_POSITION_COLUMNS),
    )
    can_interpolate = is_within_max_gap() & (length_m <= _MAX_TRACE_LENGTH_M)
    num_steps = F.when(
        can_interpolate, F.floor(length_m / _POINT_SPACING_M) + 1
    ).otherwise(1)

    def interpolate(name: str) -> Column:
        delta_to_previous = F.coalesce(F.col("prev")[name] - F.col(name), F.lit(0.0))
        return F.col(name) + delta_to_previous * F.col("step") / F.col("steps")

    return (
        fixes.where(~F.col("unmatched"))
        .with_columns(steps=num_steps)
        .rows()
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .select(*map(interpolate, MATCHED_POSITION_COLUMNS))
        .toDF(*RAW_POSITION_COLUMNS)
        .groupBy(
            encode_cell(round(METRES_PER_DEGREE / _POINT_SPACING_M)).alias("point")
        )
        .agg(*(F.round(F.avg(name), 7).alias(name) for name in RAW_POSITION_COLUMNS))
        .groupBy(*grid_cell(_BLOCKS_PER_DEGREE))
        .agg(F.collect_list(F.struct(*RAW_POSITION_COLUMNS)).alias("road_points"))
    )


def _unmatched_segments(fixes: SkewAwareGroups) -> DataFrame:
    """Return unmatched fixes and the matched fix after each segment, with metres since the previous fix."""
    metres_per_ms = (F.col("speed_kmh") + F.col("prev.speed_kmh")) / 2 / 3600
    segment_start_flag = F.when(F.col("prev.unmatched"), 0).otherwise(1)
    return (
        fixes.where(F.col("unmatched") | F.col("prev.unmatched"))
        .with_running_totals(stretch=segment_start_flag, fix_no=F.lit(1))
        .with_columns(
            driven_m=F.when(is_within_max_gap(), metres_per_ms * ms_from_previous())
        )
        .rows()
    )


def _join_candidate_road_points(
    fixes: DataFrame, blocks: DataFrame, radius_m: float
) -> DataFrame:
    """Return one row per fix and road point within ``radius_m``, using it as the matched position."""

    def explode_block_range(coordinate: str, radius_deg: Column) -> Column:
        lower = F.col(coordinate) - radius_deg
        upper = F.col(coordinate) + radius_deg
        return F.explode(
            F.sequence(
                *(F.floor(bound * _BLOCKS_PER_DEGREE) for bound in (lower, upper))
            )
        )

    lat_radius_deg = F.lit(radius_m / METRES_PER_DEGREE)
    lon_radius_deg = lat_radius_deg / F.greatest(
        F.cos(F.radians("latitude")), F.lit(0.01)
    )
    fixes_by_block = (
        fixes.drop(*MATCHED_POSITION_COLUMNS)
        .withColumn("cell_y", explode_block_range("latitude", lat_radius_deg))
        .withColumn("cell_x", explode_block_range("longitude", lon_radius_deg))
    )
    return (
        lookup_join(fixes_by_block, blocks, CELL_COLUMNS)
        .select("*", F.inline("road_points").alias(*MATCHED_POSITION_COLUMNS))
        .where(
            1000 * haversine_km(*RAW_POSITION_COLUMNS, *MATCHED_POSITION_COLUMNS)
            <= radius_m
        )
        .select(*fixes.columns)
    )


class _ViterbiStep(NamedTuple):
    """A GPS fix and its candidate road points, with positions as ``longitude + 1j * latitude``."""

    stretch: tuple[int, int, int]
    fix_no: int
    timestamp_ms: float
    driven_m: float | None
    seen: complex
    roads: np.ndarray


def _iter_viterbi_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[_ViterbiStep]:
    for batch in batches:
        latitude, longitude = (
            field.to_numpy() for field in batch["roads"].flatten().flatten()
        )
        candidates_per_fix = np.split(
            longitude + 1j * latitude, np.cumsum(batch["roads"].value_lengths())
        )
        for fix, candidates in zip(
            batch.drop_columns("roads").to_pylist(), candidates_per_fix
        ):
            segment_key = tuple(fix[name] for name in _SEGMENT_KEY)
            observed = complex(fix["longitude"], fix["latitude"])
            yield _ViterbiStep(
                segment_key,
                fix["fix_no"],
                fix["timestamp_ms"],
                fix["driven_m"],
                observed,
                candidates,
            )


def _distance_metres(delta: np.ndarray | complex, reference: complex) -> np.ndarray:
    delta_east = np.real(delta) * np.cos(np.radians(reference.imag))
    return METRES_PER_DEGREE * np.hypot(delta_east, np.imag(delta))


def _converged_prefix(
    pending: list[tuple[_ViterbiStep, np.ndarray]], states: np.ndarray
) -> list[tuple[_ViterbiStep, int]]:
    """Backtrack from ``states`` and return the paths' common prefix as (step, candidate index) pairs."""
    converged = []
    for step, backpointers in reversed(pending):
        if len(states) == 1:
            converged.append((step, states[0]))
        states = np.unique(backpointers[states])
    return converged[::-1]


def _viterbi(steps: Iterator[_ViterbiStep]) -> Iterator[tuple[_ViterbiStep, int]]:
    """Yield each step of one segment with the index of its most likely road point.

    Steps are emitted once no later fix can change them, so a segment can be arbitrarily long.
    """
    pending: list[tuple[_ViterbiStep, np.ndarray]] = []
    previous = None
    cost = np.zeros(1)
    check_threshold = _CHECK_INTERVAL_FIXES
    for current in steps:
        path_costs = np.zeros((len(current.roads), 1))
        if previous is not None:
            distance_m = current.driven_m
            if distance_m is None or current.fix_no - previous.fix_no > 1:
                distance_m = _distance_metres(
                    current.seen - previous.seen, current.seen
                )
            distance_error = np.abs(
                _distance_metres(current.roads[:, None] - previous.roads, current.seen)
                - distance_m
            )
            path_costs = cost + distance_error / (
                _STEP_ERROR_M + _STEP_ERROR_RATIO * distance_m
            )
        emission_cost = (
            _distance_metres(current.roads - current.seen, current.seen) / _GPS_ERROR_M
        ) ** 2 / 2
        previous = current
        cost = path_costs.min(axis=1) - path_costs.min() + emission_cost
        pending.append((current, path_costs.argmin(axis=1)))
        if len(pending) >= check_threshold:
            converged = _converged_prefix(pending, np.arange(len(cost)))
            yield from converged
            del pending[: len(converged)]
            check_threshold = 2 * len(pending) + _CHECK_INTERVAL_FIXES
    yield from _converged_prefix(pending, cost.argmin(keepdims=True))


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with each fix's matched position. Input must be sorted by segment and time."""
    matched_rows = (
        (
            *step.stretch[:2],
            step.timestamp_ms,
            step.roads[index].imag,
            step.roads[index].real,
        )
        for _, steps in groupby(
            _iter_viterbi_steps(batches), key=lambda step: step.stretch
        )
        for step, index in _viterbi(steps)
    )
    while rows := list(islice(matched_rows, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), [*SAMPLE_KEY, *MATCHED_POSITION_COLUMNS]
        )


def match_to_roads(samples: DataFrame, radius_m: float = 40.0) -> DataFrame:
    """Return one row per unmatched fix with its matched position and the distance ``offset_m`` to it.

    Both are null if there is no known road within ``radius_m``.
    """
    fixes = _group_gps_fixes(samples)
    segments = checkpoint(_unmatched_segments(fixes))
    step_columns = (
        *_SEGMENT_KEY,
        "fix_no",
        "timestamp_ms",
        "driven_m",
        *RAW_POSITION_COLUMNS,
    )
    unmatched = segments.where("unmatched").select(
        *step_columns, *MATCHED_POSITION_COLUMNS
    )
    end_anchors = segments.where(~F.col("unmatched")).select(
        *step_columns, *MATCHED_POSITION_COLUMNS
    )
    start_anchors = segments.where(~F.col("prev.unmatched")).select(
        *_SEGMENT_KEY, (F.col("fix_no") - 1).alias("fix_no"), "prev.*", "driven_m"
    )
    matched = (
        _join_candidate_road_points(unmatched, _road_points_by_block(fixes), radius_m)
        .union(end_anchors)
        .union(start_anchors.select(*step_columns, *MATCHED_POSITION_COLUMNS))
        .groupBy(*step_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct(*MATCHED_POSITION_COLUMNS))).alias(
                "roads"
            )
        )
        .repartition(shuffle_partitions(samples.sparkSession), *_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, "fix_no")
        .mapInArrow(
            _match_batches,
            unmatched.select(*SAMPLE_KEY, *MATCHED_POSITION_COLUMNS).schema,
        )
    )
    return (
        unmatched.select(*SAMPLE_KEY, *RAW_POSITION_COLUMNS)
        .join(matched, list(SAMPLE_KEY), "left")
        .withColumn(
            "offset_m",
            1000 * haversine_km(*RAW_POSITION_COLUMNS, *MATCHED_POSITION_COLUMNS),
        )
    )
