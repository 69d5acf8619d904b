"""Test route simplification, route similarity, vehicle encounters and map matching."""

import math
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sensorlake.models.map_matching import MATCHED_POSITION_COLUMNS, match_to_roads
from sensorlake.operators import similarity, simplify
from sensorlake.operators.encounters import vehicle_encounters
from sensorlake.operators.similarity import similar_routes
from sensorlake.plans import places
from sensorlake.session import checkpoint
from sensorlake.sources.tables import read_history
from tests.support import (
    LARGE_DATA_CONF,
    make_drive,
    make_df,
    haversine_m,
    settings,
    values,
    query_views,
)

DEGREES_PER_METRE = 1 / 111_195


def distance_to_segment(point, start, end):
    (x, y), (dx, dy) = ([p[i] - start[i] for i in (0, 1)] for p in (point, end))
    fraction = (
        max(0, min(1, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(x - fraction * dx, y - fraction * dy)


def douglas_peucker_size(points):
    distances = [distance_to_segment(point, points[0], points[-1]) for point in points]
    if max(distances) <= 10:
        return min(2, len(points))
    split = distances.index(max(distances))
    return (
        douglas_peucker_size(points[: split + 1])
        + douglas_peucker_size(points[split:])
        - 1
    )


def assert_valid_simplification(result, fixes):
    tracks = defaultdict(dict)
    for veh_id, trip, time, lat, lon in sorted(fixes):
        tracks[veh_id, trip][time] = lat, lon
    assert [row[:2] for row in result] == sorted(tracks)
    max_points = 0
    for veh_id, trip, count, retained_times in result:
        times, positions = zip(*tracks[veh_id, trip].items())
        lon_scale = math.cos(math.radians(positions[0][0]))
        points = [
            (lon * lon_scale / DEGREES_PER_METRE, lat / DEGREES_PER_METRE)
            for lat, lon in positions
        ]
        assert (count, retained_times[0], retained_times[-1]) == (
            len(times),
            times[0],
            times[-1],
        )
        for start, end in pairwise(map(times.index, retained_times)):
            assert start < end
            for point in points[start:end]:
                assert distance_to_segment(point, points[start], points[end]) <= 10.001
        max_points += 1.25 * douglas_peucker_size(points)
    assert sum(len(row[3]) for row in result) <= max_points


def test_simplified_routes_stay_within_ten_metres(spark, any_dir):
    assert_valid_simplification(
        values(places.route_simplify(spark, any_dir)),
        query_views("FROM fixes", any_dir),
    )


def test_long_straight_drive_simplifies_to_endpoints(spark, either_plan):
    rows = make_drive(
        latitude=40.0, longitude=[5 + 12 * DEGREES_PER_METRE * i for i in range(30_000)]
    )
    result = simplify.route_simplify(make_df(spark, rows), task_fixes=1000)
    assert values(result) == [(1, 1, 30_000, [0, 29_999_000])]


def test_distributed_simplification_matches_single_task_result(spark):
    rng = random.Random(1)
    lap = [
        (
            40 + 90 * DEGREES_PER_METRE * rng.random(),
            5 + 90 * DEGREES_PER_METRE * rng.random(),
        )
        for _ in range(25)
    ]
    latitudes, longitudes = map(list, zip(*lap * 5, *[lap[0]] * 150))
    samples = make_df(spark, make_drive(latitude=latitudes, longitude=longitudes))
    single_task_result = values(simplify.route_simplify(samples))
    with settings(spark, LARGE_DATA_CONF):
        assert (
            values(simplify.route_simplify(samples, task_fixes=50))
            == single_task_result
        )


def test_long_winding_track_is_simplified_end_to_end(spark, either_plan):
    steps = range(16_385)
    rows = make_drive(
        latitude=[40 + 300 * DEGREES_PER_METRE * math.sin(i / 90) for i in steps],
        longitude=[5 + 12 * DEGREES_PER_METRE * i for i in steps],
    )
    result = values(simplify.route_simplify(make_df(spark, rows)))
    assert_valid_simplification(result, [tuple(row.values()) for row in rows])


def test_every_drive_with_similar_route_gets_valid_match(spark, any_dir):
    cells = defaultdict(set)
    located_sql = "SELECT veh_id, trip, latitude, longitude FROM located WHERE veh_id + trip NOT NULL"
    for veh_id, trip, lat, lon in query_views(located_sql, any_dir):
        cells[veh_id, trip].add((math.floor(lat * 500), math.floor(lon * 500)))
    routes = {key: route for key, route in cells.items() if len(route) >= 5}

    result = values(places.similar_routes(spark, any_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(r)) for key, r in routes.items()
    )
    assert any(row[-1] for row in result)
    for veh_id, trip, _, *match, score in result:
        route_cells = routes[veh_id, trip]
        scores = {
            k: len(route_cells & r) / len(route_cells | r)
            for k, r in routes.items()
            if k[0] != veh_id
        }
        if max(scores.values()) < 0.6:
            assert [*match, score] == [None] * 3
        else:
            assert scores[tuple(match)] == score >= 0.6


def test_route_dominated_by_one_vehicle_matches_across_vehicles(spark, either_plan):
    road = {"latitude": [10.001 + i / 500 for i in range(6)], "longitude": 20.001}
    rows = [
        row for trip in range(3000) for row in make_drive(1, trip, **road)
    ] + make_drive(2, 0, **road)
    matches = similar_routes(make_df(spark, rows)).groupBy(
        "veh_id", "match_veh_id", "similarity"
    )
    assert values(matches.count()) == [(1, 2, 1.0, 3000), (2, 1, 1.0, 1)]


def test_route_variants_match_only_other_vehicles(spark, either_plan):
    def make_drive_with_detour(veh_id, trip, cells):
        latitudes = [10.001 + cell / 500 for cell in cells] + [30.001 + trip / 500]
        return make_drive(veh_id, trip, latitude=latitudes, longitude=20.001)

    rows = [
        row for trip in range(200) for row in make_drive_with_detour(1, trip, range(6))
    ]
    rows += [
        row
        for trip in range(200, 400)
        for row in make_drive_with_detour(1, trip, range(10, 16))
    ]
    rows += make_drive_with_detour(2, 400, range(-2, 6))
    matches = similar_routes(make_df(spark, rows)).groupBy(
        "veh_id", "match_veh_id", "similarity"
    )
    assert values(matches.count()) == [
        (1, None, None, 200),
        (1, 2, 0.6, 200),
        (2, 1, 0.6, 1),
    ]


def generate_similar_route_pairs(num_pairs):
    """Generate pairs of 150-cell routes on a small street grid with Jaccard similarity just above 0.6."""
    rng, rows = random.Random(num_pairs), []
    for pair_index in range(num_pairs):
        y = 10 * rng.randrange(7)
        x = 10 * rng.randrange(7)
        cells = {}
        while len(cells) < 187:
            dy, dx = rng.choice([(0, 1), (0, -1), (1, 0), (-1, 0)])
            for _ in range(10):
                y, x = (y + dy) % 70, (x + dx) % 70
                cells[10.001 + y / 500, 20.001 + x / 500] = True
        for route_index, route in enumerate((list(cells)[:150], list(cells)[37:187])):
            latitudes, longitudes = map(list, zip(*route))
            rows += make_drive(
                2 * pair_index + route_index, latitude=latitudes, longitude=longitudes
            )
    return rows


def test_candidates_scale_near_linearly_and_borderline_pairs_are_found(
    spark, monkeypatch
):
    generate_candidates = similarity.spokesman_candidates
    candidate_counts = []

    def spy_candidates(*args):
        candidates = checkpoint(generate_candidates(*args))
        candidate_counts[-1] += candidates.count()
        return candidates

    monkeypatch.setattr(similarity, "spokesman_candidates", spy_candidates)
    for num_pairs in (400, 800):
        candidate_counts.append(0)
        scores = (
            similar_routes(make_df(spark, generate_similar_route_pairs(num_pairs)))
            .toArrow()["similarity"]
            .to_pylist()
        )
        assert min(filter(None, scores)) >= 0.6
        assert scores.count(None) <= 0.03 * len(scores)
    assert candidate_counts[1] < 2.5 * candidate_counts[0]


def make_drive_through_cells(veh_id, cells, trip=1):
    latitudes = [10.001 + cell // 1000 / 500 for cell in cells]
    longitudes = [20.001 + cell % 1000 / 500 for cell in cells]
    return make_drive(veh_id, trip, latitude=latitudes, longitude=longitudes)


def test_drives_sharing_hot_cells_find_their_only_match(spark, monkeypatch):
    generate_candidates = similarity.rare_cell_candidates
    candidate_counts = []
    rows = []

    def spy_candidates(*args):
        candidates = checkpoint(generate_candidates(*args))
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(similarity, "rare_cell_candidates", spy_candidates)
    # Each drive covers 50 cells: all drives share 36, and each matching pair shares 38.
    for veh_id in range(600):
        pair_cell = 1000 + veh_id // 2 * 2
        unique_cell = 10_000 + 12 * veh_id
        rows += make_drive_through_cells(
            veh_id,
            [
                *range(36),
                pair_cell,
                pair_cell + 1,
                *range(unique_cell, unique_cell + 12),
            ],
        )
    matches = values(
        similar_routes(make_df(spark, rows)), "veh_id", "match_veh_id", "similarity"
    )
    assert matches == [(veh_id, veh_id ^ 1, 38 / 62) for veh_id in range(600)]
    assert candidate_counts[0] <= 600


@pytest.mark.parametrize("least", [0.35, 0.6])
def test_rare_cell_candidates_alone_find_best_match_for_every_drive(
    spark, hot_keys, monkeypatch, least
):
    rng = random.Random(2)
    routes = {
        (rng.randrange(5), trip): {
            *range(rng.randrange(9)),
            *rng.sample(range(40), 5 + trip % 9),
        }
        for trip in range(300)
    }
    rows = [
        row
        for (veh, trip), cells in routes.items()
        for row in make_drive_through_cells(veh, cells, trip)
    ]
    monkeypatch.setattr(similarity, "SEARCHES", ())
    matches = values(
        similar_routes(make_df(spark, rows), least), "veh_id", "trip", "similarity"
    )
    assert len(matches) == len(routes) and any(score for *_, score in matches)
    for veh_id, trip, score in matches:
        route_cells = routes[veh_id, trip]
        best_score = max(
            len(route_cells & r) / len(route_cells | r)
            for key, r in routes.items()
            if key[0] != veh_id
        )
        assert score == (best_score if best_score >= least else None)


@pytest.mark.parametrize(
    ("here", "there", "apart_ms", "meet"),
    [
        ((10.0, 179.9999), (10.0, -179.9999), 5000, True),
        ((89.9999, 0.0), (89.9999, 180.0), -5000, True),
        ((10.0, 10.0), (10.0 + 49.9 * DEGREES_PER_METRE, 10.0), 0, True),
        ((10.0, 10.0), (10.0 + 50.1 * DEGREES_PER_METRE, 10.0), 0, False),
        ((10.0, 10.0), (10.0, 10.0), 5001, False),
    ],
)
def test_encounters_at_thresholds_and_across_antimeridian_and_pole(
    spark, here, there, apart_ms, meet
):
    rows = [
        *make_drive(
            1, day_num=2.0, timestamp_ms=[0], latitude=here[0], longitude=here[1]
        ),
        *make_drive(
            2,
            day_num=2.0,
            timestamp_ms=[apart_ms],
            latitude=there[0],
            longitude=there[1],
        ),
    ]
    distances = values(vehicle_encounters(make_df(spark, rows)), "min_distance_m")
    assert distances == ([(pytest.approx(haversine_m(here, there)),)] if meet else [])


def test_map_matching_recovers_held_out_positions_better_than_gps(spark, fleet_dir):
    history = read_history(spark, fleet_dir)
    is_held_out = (F.col("trip") % 7 == 0) & F.col("timestamp_ms").between(
        15_000, 45_000
    )
    masked_df = history.withColumns(
        {name: F.when(~is_held_out, F.col(name)) for name in MATCHED_POSITION_COLUMNS}
    )
    key_cols = ("veh_id", "trip", "timestamp_ms")
    held_out_df = history.where(is_held_out).dropna(
        subset=[*key_cols, *MATCHED_POSITION_COLUMNS]
    )
    ground_truth = {
        row[:3]: row[3:]
        for row in values(held_out_df, *key_cols, *MATCHED_POSITION_COLUMNS)
    }

    matched_rows = [
        row
        for row in values(match_to_roads(masked_df))
        if row[:3] in ground_truth and row[5]
    ]
    assert len(matched_rows) > 0.8 * len(ground_truth)
    gps_error = statistics.median(
        haversine_m(row[3:5], ground_truth[row[:3]]) for row in matched_rows
    )
    match_error = statistics.median(
        haversine_m(row[5:7], ground_truth[row[:3]]) for row in matched_rows
    )
    assert match_error < 0.8 * gps_error


def test_map_matching_covers_exactly_the_unmatched_fixes(spark, awkward_dir, hot_keys):
    unmatched_sql = """
        FROM fixes ANTI JOIN (
            FROM located WHERE abs(matched_latitude) <= 90 AND abs(matched_longitude) <= 180
        ) USING (veh_id, trip, timestamp_ms)"""
    result = values(match_to_roads(read_history(spark, awkward_dir)))
    assert [row[:5] for row in result] == sorted(
        query_views(unmatched_sql, awkward_dir)
    )
    assert all(row[-1] is None or row[-1] <= 40 for row in result)


def test_map_matching_does_not_snap_to_nearer_parallel_road(spark):
    longitudes = [1 + 10 * DEGREES_PER_METRE * i for i in range(7)]
    south_lat = 1.0
    north_lat = 1 + 30 * DEGREES_PER_METRE

    def make_eastbound_drive(latitude, trip, **overrides):
        road = {
            "latitude": latitude,
            "matched_latitude": latitude,
            "matched_longitude": longitudes,
        }
        return make_drive(
            trip=trip, longitude=longitudes, speed_kmh=36.0, **road | overrides
        )

    noisy_lats = (
        [south_lat] * 3 + [south_lat + 19 * DEGREES_PER_METRE] + [south_lat] * 3
    )
    lats_with_gap = [south_lat] + [None] * 5 + [south_lat]
    off_map = make_drive(trip=4, latitude=[2.0], longitude=2.0)
    rows = (
        make_eastbound_drive(south_lat, 1)
        + make_eastbound_drive(north_lat, 2)
        + make_eastbound_drive(noisy_lats, 3, matched_latitude=lats_with_gap)
        + off_map
    )
    matched_rows = values(
        match_to_roads(make_df(spark, rows)), "trip", "matched_latitude"
    )
    assert matched_rows == [(3, south_lat)] * 5 + [(4, None)]


def test_outlier_fix_stays_on_its_road_regardless_of_segment_length(spark):
    south_lat = 1.0
    north_lat = 1 + 30 * DEGREES_PER_METRE

    def make_eastbound_drive(trip, latitudes, matched_latitude):
        longitudes = [1 + 10 * DEGREES_PER_METRE * i for i in range(len(latitudes))]
        road = {"matched_latitude": matched_latitude, "matched_longitude": longitudes}
        return make_drive(
            trip=trip, latitude=latitudes, longitude=longitudes, speed_kmh=36.0, **road
        )

    lengths = (256, 257, 1001, 2048, 2049)
    rows = make_eastbound_drive(
        1, [south_lat] * 2100, south_lat
    ) + make_eastbound_drive(2, [north_lat] * 2100, north_lat)
    for length in lengths:
        rows += make_eastbound_drive(
            length,
            [south_lat] * (length - 1) + [south_lat + 19 * DEGREES_PER_METRE],
            None,
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        counts_by_latitude = (
            match_to_roads(make_df(spark, rows)).groupBy("matched_latitude").count()
        )
        assert values(counts_by_latitude) == [(south_lat, sum(lengths))]
