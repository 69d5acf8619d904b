"""Tests for the standard reports, using small inputs with hand-computed expected results."""

import math

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import events, fleet, paging, trips, vehicles
from sensorlake.operators.cleaning import normalize_column_names, clean
from sensorlake.schema import DRIVE_KEY, SAMPLE_COLUMNS
from sensorlake.sources.tables import read_history
from tests.support import assert_rows, make_drive, make_df, values

KM_PER_DEGREE = 111.19492664455873


def test_sample_violating_two_anomaly_rules_counts_twice(spark):
    rows = make_drive(
        speed_kmh=[0, 0, 5, 5, 5, math.nan],
        engine_rpm=[6000, 6001, math.nan, 0, None, None],
        maf_g_sec=[-1, 1, 1, 1, math.inf, 1],
    )
    assert values(vehicles.anomaly_counts(make_df(spark, rows))) == [
        (1, 1, 6, 1, 2, 1, 1, 5, 4)
    ]


def test_vehicle_summary_requires_trip_and_leaves_missing_metrics_null(spark):
    rows = [
        *make_drive(1, trip=None, speed_kmh=[50]),
        *make_drive(2, maf_g_sec=[-1]),
        *make_drive(3, speed_kmh=[0, 0], engine_rpm=800, maf_g_sec=[14.7 * 740, -1]),
    ]
    summary_df = vehicles.vehicle_summary(make_df(spark, rows))
    assert values(summary_df) == [
        (2, 1, None, None, None, 0),
        (3, 1, 0.0, 800.0, 1.0, 0),
    ]


def test_average_speed_rounds_half_up(spark):
    rows = make_drive(speed_kmh=[1.0, 1.01]) + make_drive(
        trip=2, speed_kmh=[8.43, 10.44]
    )
    assert values(trips.trip_summary(make_df(spark, rows)), "avg_speed") == [
        (1.01,),
        (9.44,),
    ]


def test_last_position_breaks_ties_and_ranks_missing_timestamps_lowest(spark):
    rows = make_drive(
        timestamp_ms=[5, 5, 5, math.nan, 9],
        latitude=[1, 2, 2, 3, 4],
        longitude=[9, 1, 1, 3, None],
        speed_kmh=[9, None, 0, 3, 4],
    )
    assert values(vehicles.vehicle_last_position(make_df(spark, rows))) == [
        (1, 2, 1, 0, 5)
    ]


def test_last_position_uses_latest_trip_when_requested(spark):
    rows = make_drive(
        day_num=[1.0, 2.0, math.nan], timestamp_ms=[8, 3, 9], latitude=[1, 2, 3]
    )
    samples_df = make_df(spark, [row | {"longitude": 7} for row in rows])
    assert values(vehicles.vehicle_last_position(samples_df), "lat") == [(3,)]
    assert values(
        vehicles.vehicle_last_position(samples_df, latest_trip=True), "lat"
    ) == [(2,)]


def test_distance_excludes_segments_with_missing_coordinates(spark, either_plan):
    rows = make_drive(latitude=[0, 1, None, 3, 4], longitude=7) + make_drive(
        trip=2, latitude=[1]
    )
    samples_df = make_df(spark, rows)
    assert values(trips.trip_summary(samples_df), "trip", "distance_km") == [
        (1, 222.39),
        (2, None),
    ]
    km = KM_PER_DEGREE
    assert_rows(
        values(
            trips.trip_segments(samples_df, trip=1), "seq_no", "segment_km", "total_km"
        ),
        [(1, None, 0), (2, km, km), (3, None, km), (4, None, km), (5, km, 2 * km)],
    )


def test_grouping_by_drive_key_separates_vehicles_with_same_trip_number(spark):
    rows = make_drive(5, latitude=[0, 1], longitude=7) + make_drive(
        4, latitude=[0, 2], longitude=7
    )
    samples_df = make_df(spark, rows)
    assert values(trips.trip_summary(samples_df), "veh_id", "distance_km") == [
        (4, 222.39)
    ]
    per_drive_df = trips.trip_summary(samples_df, by=DRIVE_KEY)
    assert values(per_drive_df, "veh_id", "distance_km") == [(4, 222.39), (5, 111.195)]


def test_timeline_preserves_nulls_and_truncates_at_limit(spark, either_plan):
    rows = make_drive(
        timestamp_ms=[3, None, 1, 1, 9], speed_kmh=[30, 5, 10, None, 90], engine_rpm=800
    )
    assert values(trips.trip_timeline(make_df(spark, rows), limit=4)) == [
        (1, 4, [None, 1, 1, 3], [5, None, 10, 30], [800] * 4, [None] * 4)
    ]


def test_speeding_threshold_is_exclusive_and_day_bounds_are_exact(spark):
    days = [3.9, 4.0, 5.0, 5.3, None, 4.5]
    samples_df = make_df(spark, make_drive(day_num=days, speed_kmh=[81] * 5 + [80]))
    assert values(
        events.speeding_events(samples_df, day_min=4, day_max=5), "day_num"
    ) == [(4,), (5,)]
    assert values(
        events.speeding_events(samples_df, limit=1), "rank_no", "day_num"
    ) == [(1, None)]
    assert events.speeding_events(samples_df, threshold=81).isEmpty()
    assert events.speeding_events(samples_df, veh_id=2).isEmpty()


def test_top_speeder_breaks_ties_by_smallest_non_null_id_or_is_null(spark):
    rows = (
        make_drive(9, speed_kmh=[90])
        + make_drive(8, speed_kmh=[90])
        + make_drive(None, speed_kmh=[90, 90])
    )
    samples_df = make_df(spark, rows)
    assert values(fleet.fleet_summary(samples_df)) == [(2, 1, 90.0, None, 8, 1)]
    assert values(fleet.fleet_summary(samples_df, threshold=90)) == [
        (2, 1, 90.0, None, None, None)
    ]
    assert values(events.top_speeding_vehicle(samples_df, limit=5)) == [
        (1, 8, 1),
        (2, 9, 1),
    ]


@pytest.mark.parametrize(
    ("report", "key", "wanted"),
    [
        (vehicles.vehicle_summary, "veh_id", 0),
        (vehicles.vehicle_last_position, "veh_id", 7),
        (trips.trip_summary, "trip", 1),
        (trips.trip_timeline, "trip", 1),
    ],
)
def test_filtering_by_key_returns_matching_row_of_full_report(
    spark, awkward_dir, report, key, wanted
):
    samples_df = read_history(spark, awkward_dir)
    [row] = values(report(samples_df, **{key: wanted}))
    assert row in values(report(samples_df))
    assert report(samples_df, **{key: 404}).isEmpty()


@pytest.mark.parametrize(
    ("report", "parameters"),
    [
        (events.speeding_events, {"threshold": -0.1}),
        (events.speeding_events, {"threshold": math.nan}),
        (events.speeding_events, {"limit": 0}),
        (events.speeding_events, {"limit": 1001}),
        (events.high_rpm_driving, {"threshold": -1}),
        (events.high_rpm_driving, {"limit": 1001}),
        (fleet.fleet_summary, {"threshold": -1}),
        (trips.trip_timeline, {"limit": 0}),
        (trips.trip_timeline, {"limit": 5001}),
    ],
)
def test_rejects_out_of_range_parameters(spark, report, parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        report(make_df(spark, []), **parameters)


def test_cursor_pagination_matches_numbered_page_order(spark):
    texts = ["é", "Z", "", None] + ["a"] * 9
    rows = [{}] * 3 + [{"veh_id": 1, "bus_stops": text} for text in texts]
    samples_df = make_df(spark, rows + make_drive(2, speed_kmh=[math.nan, 3]))
    numbered_df = paging.record_pages(samples_df, page_rows=4).orderBy(
        "page_no", "row_in_page"
    )
    fetched_rows, cursor = [], None
    while page := paging.records_page(samples_df, cursor, limit=4).collect():
        fetched_rows = fetched_rows + page
        cursor = paging.next_cursor(page, cursor)
    assert fetched_rows == numbered_df.select(*SAMPLE_COLUMNS).collect()
    assert len(fetched_rows) == 18


def test_cleaning_keeps_negative_energy_and_null_ids(spark):
    rows = make_drive(
        None, speed_kmh=[0, 1, -1, None, 2], energy_consumption=[-1, math.nan, 1, 1, 0]
    )
    assert values(clean(make_df(spark, rows)), "speed_kmh") == [(0,), (2,)]


def test_normalize_column_names_renames_only_raw_headers_present(spark):
    raw_df = spark.range(1).withColumns(
        {"Vehicle Speed[km/h]": F.lit(1), "VehId": F.lit(2)}
    )
    assert normalize_column_names(raw_df).columns == ["id", "speed_kmh", "veh_id"]
