"""Tests that task count, not task size, scales with the input. All drives are synthetic."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from sensorlake import maintenance
from sensorlake.models.map_matching import match_to_roads
from sensorlake.operators import behaviour, energy, faults
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.hot_keys import HOT_KEY_ROWS_SETTING, estimate_key_sizes
from sensorlake.skew.tasks import TASK_ROWS_SETTING
from sensorlake.sources.store import SampleStore
from tests.support import assert_rows, make_drive, make_df, settings, values

VEHICLE_IDS = range(40)
NUM_POINTS = 41


def make_fleet_df(spark, **series):
    """Build a DataFrame with an identical drive for each vehicle."""
    return make_df(
        spark, [row for veh_id in VEHICLE_IDS for row in make_drive(veh_id, **series)]
    )


@contextmanager
def a_task_per_drive(spark):
    """Set the task size to one drive and assert that some stage has at least as many tasks as drives."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {TASK_ROWS_SETTING: str(NUM_POINTS)}):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= len(VEHICLE_IDS)


@pytest.mark.parametrize("row_count", [1_000_000, 4_000_000])
@pytest.mark.parametrize("key", ["id DIV 50", "if(id % 3 = 0, NULL, id DIV 50)"])
def test_partition_size_stays_bounded_as_group_count_grows(spark, row_count, key):
    groups = SkewAwareGroups.of(
        spark.range(row_count).select(F.expr(key).alias("key")), ["key"]
    )
    partition_sizes_df = groups.ordinary.groupBy(F.spark_partition_id()).count()
    assert max(values(partition_sizes_df, "count")) < (300_000,)
    assert groups.rows().count() == row_count


@pytest.mark.parametrize("row_count", [0, 2_000_000])
def test_row_count_is_estimated_when_hot_key_threshold_exceeds_input(spark, row_count):
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(10**9)}):
        is_hot, estimated_rows = estimate_key_sizes(spark.range(row_count), ["id"])
    assert is_hot is None
    assert estimated_rows == pytest.approx(row_count, rel=0.1)


def test_stuck_speed_detection_respects_task_size(spark):
    with a_task_per_drive(spark):
        runs = values(
            faults.stuck_speed_runs(make_fleet_df(spark, speed_kmh=[30] * NUM_POINTS))
        )
    assert runs == [(veh_id, 1, 0, 40_000, NUM_POINTS, 30) for veh_id in VEHICLE_IDS]


def test_fuel_measurement_respects_task_size(spark):
    samples_df = make_fleet_df(spark, maf_g_sec=[14.7] * NUM_POINTS, fuel_rate_l_hr=3.6)
    with a_task_per_drive(spark):
        fuel_rows = values(energy.measured_fuel(samples_df))
    assert_rows(
        fuel_rows, [(veh_id, 40.0, 41 / 740, 40 / 740, 0.04) for veh_id in VEHICLE_IDS]
    )


def test_compaction_respects_task_size(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path / "store"))
    samples_df = make_fleet_df(spark, speed_kmh=[30] * NUM_POINTS, day_num=1.5)
    for run_no in (1, 2):
        store.append(samples_df.withColumn("run_no", F.lit(run_no)))
    with a_task_per_drive(spark):
        maintenance.compact(store)
    assert values(store.samples()) == values(samples_df)
    assert values(store.read().select("run_no").distinct()) == [(2,)]


def test_compaction_keeps_distinct_rows_with_duplicate_or_null_keys(
    spark, tmp_path, either_plan
):
    store = SampleStore(spark, str(tmp_path / "store"))
    rows = [
        *make_drive(step_ms=0, speed_kmh=[10, 20]),
        {"speed_kmh": 10},
        {"speed_kmh": 20},
    ]
    single_row_drive = make_drive(veh_id=2, speed_kmh=[10])
    store.append(
        make_df(
            spark,
            rows * 3
            + single_row_drive
            + [single_row_drive[0] | {"timestamp_ms": -0.0}],
        )
    )
    with settings(spark, {TASK_ROWS_SETTING: "1"}):
        maintenance.compact(store)
    assert values(store.samples()) == values(make_df(spark, rows + single_row_drive))


def test_map_matching_respects_task_size(spark):
    latitudes = [42 + step / 10_000 for step in range(NUM_POINTS)]
    latitudes_with_gap = [*latitudes[:20], None, *latitudes[21:]]
    samples_df = make_fleet_df(
        spark,
        latitude=latitudes,
        longitude=-83,
        matched_latitude=latitudes_with_gap,
        matched_longitude=-83,
    ).withColumn("speed_kmh", F.lit(40.0))
    with a_task_per_drive(spark):
        matched_rows = values(
            match_to_roads(samples_df), "veh_id", "timestamp_ms", "offset_m"
        )
    assert matched_rows == [
        (veh_id, 20_000, pytest.approx(11.12, abs=0.01)) for veh_id in VEHICLE_IDS
    ]


def test_harsh_event_detection_respects_task_size(spark):
    with a_task_per_drive(spark):
        events = values(
            behaviour.harsh_events(
                make_fleet_df(spark, speed_kmh=[50] * (NUM_POINTS - 1) + [30])
            )
        )
    assert events == [
        (veh_id, 1, 40_000, "braking", 50, 30, -20) for veh_id in VEHICLE_IDS
    ]


def test_timeline_resampling_respects_task_size(spark):
    samples_df = make_fleet_df(
        spark, step_ms=2000, speed_kmh=list(range(0, 2 * NUM_POINTS, 2))
    )
    with a_task_per_drive(spark):
        resampled_rows = values(behaviour.timeline_resample(samples_df))
    seconds = range(2 * NUM_POINTS - 1)
    assert resampled_rows == [
        (veh_id, 1, s, s, s % 2 == 1) for veh_id in VEHICLE_IDS for s in seconds
    ]


def test_idling_detection_respects_task_size(spark):
    samples_df = make_fleet_df(
        spark, speed_kmh=[0] * NUM_POINTS, engine_rpm=800, maf_g_sec=14.7
    )
    with a_task_per_drive(spark):
        episodes = values(behaviour.idling_episodes(samples_df))
    assert_rows(
        episodes,
        [(veh_id, 1, 0.0, 40_000.0, NUM_POINTS, 40 / 740) for veh_id in VEHICLE_IDS],
    )
