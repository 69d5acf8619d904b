"""Tests that compare the graph jobs against pure-Python reference implementations."""

import heapq
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from sensorlake.operators.hotspots import stop_hotspots
from sensorlake.operators.network import road_cell_rank, travel_time_reach
from sensorlake.plans import places
from tests.support import assert_rows, make_drive, make_df, values, query_views


def get_visits_by_drive(data_dir):
    """Return each drive's ordered cell visits as (cell, timestamp of the first GPS fix)."""
    tracks = defaultdict(list)
    for veh_id, trip, timestamp, lat, lon in sorted(
        query_views("FROM fixes", data_dir)
    ):
        tracks[veh_id, trip].append(
            ((math.floor(lat * 200), math.floor(lon * 200)), timestamp)
        )
    return [
        [next(group) for _, group in groupby(track, lambda fix: fix[0])]
        for track in tracks.values()
    ]


def make_drive_through_cells(cells, cells_per_degree=200, **drive_options):
    latitudes, longitudes = (
        [(n + 0.5) / cells_per_degree for n in axis] for axis in zip(*cells)
    )
    return make_drive(latitude=latitudes, longitude=longitudes, **drive_options)


def test_cell_rank_matches_pagerank_power_iteration(spark, any_dir):
    drives = get_visits_by_drive(any_dir)
    cells = {cell for visits in drives for cell, _ in visits}
    edges = [(a, b) for visits in drives for (a, _), (b, _) in pairwise(visits)]
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(20):
        dangling_mass = sum(
            score for cell, score in scores.items() if not out_degree[cell]
        )
        next_scores = dict.fromkeys(cells, (0.15 + 0.85 * dangling_mass) / len(cells))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    expected = [(*cell, out_degree[cell], score) for cell, score in scores.items()]
    assert_rows(values(places.road_cell_rank(spark, any_dir)), expected)


def test_cell_rank_is_uniform_without_edges(spark):
    rows = make_drive_through_cells([(1, 1), (1, 1)]) + make_drive_through_cells(
        [(-4, 9)], trip=2
    )
    ranks_df = road_cell_rank(make_df(spark, rows), iterations=2)
    assert_rows(values(ranks_df), [(1, 1, 0, 0.5), (-4, 9, 0, 0.5)])


def test_travel_time_reach_matches_dijkstra(spark, any_dir):
    drives = get_visits_by_drive(any_dir)
    durations = defaultdict(lambda: defaultdict(list))
    for (a, start_ms), (b, end_ms) in (
        pair for visits in drives for pair in pairwise(visits)
    ):
        if abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1:
            durations[a][b].append(end_ms - start_ms)
    start_counts = Counter(visits[0][0] for visits in drives)
    queue = [(0.0, min(start_counts, key=lambda cell: (-start_counts[cell], cell)))]
    shortest_times = {}
    while queue:
        travel_ms, cell = heapq.heappop(queue)
        if cell not in shortest_times and travel_ms <= 600_000:
            shortest_times[cell] = travel_ms
            for target, edge_durations in durations[cell].items():
                heapq.heappush(
                    queue, (travel_ms + statistics.median_low(edge_durations), target)
                )

    expected = [(*cell, travel_ms) for cell, travel_ms in shortest_times.items()]
    assert_rows(values(places.travel_time_reach(spark, any_dir)), expected)


def test_travel_time_reach_finds_shortest_path_across_tiles(spark):
    slow_route = make_drive_through_cells([(0, 0), (0, 1), (0, 2)], step_ms=300_000)
    bypass_route = make_drive_through_cells(
        [(0, 0), (-1, -1), (-1, 0), (0, 1)], trip=2, step_ms=100_000 / 3
    )
    onward_route = make_drive_through_cells(
        [(0, 2), (0, 3), (0, 4)], trip=3, step_ms=200_000
    )
    reach_df = travel_time_reach(
        make_df(spark, slow_route + bypass_route + onward_route)
    ).where("cell_y = 0")
    assert_rows(
        values(reach_df, "cell_x", "travel_ms"), [(0, 0), (1, 1e5), (2, 4e5), (3, 6e5)]
    )


@pytest.mark.parametrize("density", [0.35, 0.6])
def test_hotspots_match_flood_fill_across_tile_boundaries(spark, either_plan, density):
    rng = random.Random(7)
    hotspot_cells = {
        (y, x) for y in range(-20, 20) for x in range(-20, 20) if rng.random() < density
    }
    hotspot_cells |= {(30 + x % 2, x) for x in range(-2100, 2100)}
    rows = [
        row
        for trip in (1, 2)
        for row in make_drive_through_cells(
            sorted(hotspot_cells), 500, trip=trip, speed_kmh=0.0
        )
    ]
    single_drive_rows = make_drive_through_cells(
        [(y, 0) for y in range(20, 30)] * 2, 500, trip=3, speed_kmh=0.0
    )

    expected, unvisited = [], set(hotspot_cells)
    for seed in sorted(hotspot_cells):
        component = [seed] if seed in unvisited else []
        unvisited.discard(seed)
        for y, x in component:
            neighbours = {
                (y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)
            } & unvisited
            component += neighbours
            unvisited -= neighbours
        expected += [(*cell, 2, *seed, len(component)) for cell in component]

    assert_rows(
        values(stop_hotspots(make_df(spark, rows + single_drive_rows))), expected
    )
