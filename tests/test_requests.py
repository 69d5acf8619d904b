"""Test batch request responses against hand-computed results and single-request reports."""

import math
import random
import re
from collections import Counter

import pytest

from sensorlake.operators import events, requests, threshold_requests
from sensorlake.schema import REQUEST_SCHEMA
from tests.support import (
    make_drive,
    make_df,
    get_physical_plan,
    count_rows_shuffled,
    settings,
    values,
)

RNG = random.Random(1)
DAYS = [None, -1.5, 0.0, 0.25, 3.0, 5.0, 5.3, 9.9]
SAMPLES = [
    {
        "veh_id": RNG.choice([None, 1, 2, 3]),
        "trip": RNG.randrange(4),
        "day_num": RNG.choice(DAYS),
        "speed_kmh": (speed := RNG.randrange(1200) / 8),
        "engine_rpm": speed,
    }
    for _ in range(1500)
]
REQUEST_PARAMS = [
    {
        "threshold": step / 8,
        "veh_id": RNG.choice([None, None, 1, 3, 9]),
        "day_min": RNG.choice([None, None, -2, 0, 3, 5]),
        "day_max": RNG.choice([None, None, 0, 3, 5, 2**63 - 1]),
        "row_limit": RNG.choice([1, 3, 20]),
    }
    for step in range(1000)
]


def make_request_log(spark, request_params, **common_fields):
    rows = [
        common_fields | request | {"request_id": request_id}
        for request_id, request in enumerate(request_params)
    ]
    return make_df(spark, rows, REQUEST_SCHEMA)


def brute_force_ranking(request, group_cols, filter_by_day):
    """Return a request's groups ranked by sample count, using a full scan of the samples."""

    def matches_request(row):
        day = math.nan if row["day_num"] is None else row["day_num"]
        day_min, day_max = (
            (request["day_min"], request["day_max"]) if filter_by_day else (None, None)
        )
        in_day_range = (day_min is None or day >= day_min) and (
            day_max is None or day <= day_max
        )
        matches_vehicle = request["veh_id"] in (None, row["veh_id"])
        return (
            in_day_range and matches_vehicle and row["speed_kmh"] > request["threshold"]
        )

    counts = Counter(
        tuple(row[name] for name in group_cols)
        for row in SAMPLES
        if matches_request(row)
    )
    ranked_keys = sorted(
        counts, key=lambda key: (-counts[key], [-9 if v is None else v for v in key])
    )
    return [(*key, counts[key]) for key in ranked_keys]


@pytest.mark.parametrize(
    ("report", "answer_all", "answer_one", "group"),
    [
        (
            "speeding",
            "speeding_requests",
            "speeding_events",
            ("veh_id", "trip", "day_num"),
        ),
        ("high_rpm", "high_rpm_requests", "high_rpm_driving", ("veh_id", "trip")),
    ],
)
def test_batch_rankings_match_reference_for_many_thresholds(
    spark, report, answer_all, answer_one, group
):
    samples = make_df(spark, SAMPLES)
    filter_by_day = "day_num" in group
    request_log = make_request_log(spark, REQUEST_PARAMS, report=report)
    responses = values(getattr(threshold_requests, answer_all)(request_log, samples))
    assert [row[: len(group) + 3] for row in responses] == [
        (request_id, rank, *row)
        for request_id, request in enumerate(REQUEST_PARAMS)
        for rank, row in enumerate(
            brute_force_ranking(request, group, filter_by_day)[: request["row_limit"]],
            start=1,
        )
    ]
    for request_id in range(0, 1000, 250):
        request = REQUEST_PARAMS[request_id]
        param_names = ["threshold", "veh_id"] + ["day_min", "day_max"] * filter_by_day
        parameters = {name: request[name] for name in param_names} | {
            "limit": request["row_limit"]
        }
        single_response = values(getattr(events, answer_one)(samples, **parameters))
        assert [row[1:] for row in responses if row[0] == request_id] == single_response


def test_ranking_is_independent_of_request_count_per_vehicle(spark, either_plan):
    direct_join_limit = threshold_requests.MAX_DIRECT_JOIN_QUERIES
    veh_ids = [1] * direct_join_limit + [2] * (direct_join_limit + 1) + [None, 9]
    request_params = [
        request | {"veh_id": veh_id}
        for request, veh_id in zip(REQUEST_PARAMS[::25], veh_ids)
    ]
    request_log = make_request_log(spark, request_params, report="speeding")
    responses = values(
        threshold_requests.speeding_requests(request_log, make_df(spark, SAMPLES))
    )
    assert [row[:6] for row in responses] == [
        (request_id, rank + 1, *row)
        for request_id, request in enumerate(request_params)
        for rank, row in enumerate(
            brute_force_ranking(request, events.SPEEDING_GROUP_KEY, True)[
                : request["row_limit"]
            ]
        )
    ]


@pytest.mark.parametrize("veh_id", [1, None])
def test_duplicate_requests_and_samples_with_missing_values(spark, veh_id):
    days = [5, 5.3, None, math.nan, 5, 5]
    speeds = [90, 95, 85, 87, math.inf, 80]
    samples = make_df(spark, make_drive(trip=None, day_num=days, speed_kmh=speeds) * 2)
    request_params = [
        {"request_id": 1, "day_max": 5},
        {"request_id": 1, "day_max": 5},
        {"request_id": 1, "day_min": 5, "threshold": 90},
        {"request_id": 2, "day_min": 6, "day_max": 5},
        {"request_id": 3, "day_min": 5, "threshold": -0.0, "row_limit": 1},
        {"request_id": None, "threshold": math.nan, "row_limit": 1},
    ]
    common_fields = {"report": "speeding", "veh_id": veh_id}
    request_log = make_df(
        spark, [request | common_fields for request in request_params], REQUEST_SCHEMA
    )
    assert values(threshold_requests.speeding_requests(request_log, samples)) == [
        (None, 1, 1, None, None, 4, 87, 86),
        (1, 1, 1, None, 5, 2, 90, 90),
        (1, 1, 1, None, 5, 2, 90, 90),
        (1, 1, 1, None, 5.3, 2, 95, 95),
        (3, 1, 1, None, 5, 4, 90, 85),
    ]


def test_ranked_trips_are_not_reshuffled_for_join_on_same_key(spark):
    request_log = make_request_log(spark, REQUEST_PARAMS[:20], report="speeding")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            threshold_requests.speeding_requests(request_log, make_df(spark, SAMPLES))
        )
    assert not re.search(r"hashpartitioning\((cast|knownfloatingpointnormalized)", plan)


def test_trips_of_rarely_requested_vehicles_are_shuffled_at_most_four_times(spark):
    samples = spark.range(10_000).selectExpr(
        "id % 50 AS veh_id",
        "id AS trip",
        "double(id % 7) AS day_num",
        "90D AS speed_kmh",
    )
    request_params = [{"veh_id": veh_id, "day_max": 7 + veh_id} for veh_id in range(50)]
    request_log = make_request_log(spark, request_params, report="speeding")

    def run_requests():
        assert (
            len(values(threshold_requests.speeding_requests(request_log, samples)))
            == 10_000
        )

    assert count_rows_shuffled(spark, run_requests) < 4.5 * 10_000


def test_top_speeding_vehicle_matches_reference_for_many_thresholds(spark):
    request_log = make_request_log(spark, REQUEST_PARAMS, report="fleet_summary")
    expected = []
    for request in REQUEST_PARAMS:
        vehicles = [
            row
            for row in brute_force_ranking(
                request | {"veh_id": None}, ["veh_id"], False
            )
            if row[0]
        ]
        expected.append((request["threshold"], 1, len(vehicles), *vehicles[0]))
    top_vehicles = threshold_requests.top_speeding_by_threshold(
        request_log, make_df(spark, SAMPLES)
    )
    assert values(top_vehicles) == expected


def test_default_negative_and_unexceeded_thresholds(spark):
    request_params = [{"threshold": value} for value in (None, 80, math.nan, -0.1, 90)]
    samples = make_df(
        spark, make_drive(2, speed_kmh=[80, 81, 90]) + make_drive(1, speed_kmh=[85, 85])
    )
    request_log = make_request_log(spark, request_params, report="fleet_summary")
    top_vehicles = threshold_requests.top_speeding_by_threshold(request_log, samples)
    assert values(top_vehicles) == [(80, 3, 2, 1, 2), (90, 1, 0, None, None)]


def test_request_outcomes_follow_precedence_order(spark):
    cases = [
        ("unknown_report", {"report": "Speeding"}),
        ("invalid", {"report": "last_position"}),
        ("invalid", {"report": "trip_summary", "veh_id": 1}),
        ("invalid", {"report": "fleet_summary", "threshold": -0.1}),
        ("ok", {"report": "fleet_summary", "threshold": 0, "row_limit": 0}),
        ("ok", {"report": "speeding", "row_limit": 1000, "veh_id": 9}),
        ("invalid", {"report": "high_rpm", "row_limit": 1001}),
        ("ok", {"report": "trip_timeline", "trip": 1, "row_limit": 5000}),
        ("invalid", {"report": "trip_timeline", "trip": 9, "row_limit": 5001}),
        ("not_found", {"report": "trip_timeline", "trip": 9, "row_limit": 1}),
        ("not_found", {"report": "last_position", "veh_id": 1}),
        ("ok", {"report": "last_position", "veh_id": 2}),
        ("not_found", {"report": "vehicle_summary", "veh_id": 2}),
    ]
    samples = make_df(
        spark,
        make_drive(latitude=[1.0]) + make_drive(2, None, latitude=[0.0], longitude=0.0),
    )
    expected_outcomes, request_params = zip(*cases)
    outcomes_df = requests.request_outcomes(
        make_request_log(spark, request_params), samples
    )
    assert values(outcomes_df) == list(enumerate(expected_outcomes))


def test_limited_timeline_is_prefix_of_full_timeline(spark):
    samples = make_df(spark, make_drive(timestamp_ms=[5, None, 5], speed_kmh=[2, 3, 1]))
    request_params = [{"row_limit": 2}, {}, {"row_limit": 0}, {"trip": 9}]
    request_log = make_request_log(
        spark, request_params, report="trip_timeline", trip=1
    )
    responses = requests.timeline_requests(request_log, samples)
    assert values(responses, "request_id", "seq_no", "speed_kmh") == [
        (0, 1, 3),
        (0, 2, 1),
        (1, 1, 3),
        (1, 2, 1),
        (1, 3, 2),
    ]
