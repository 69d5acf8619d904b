"""Test that approximate counts and percentiles stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from sensorlake.operators.sketches import approx_fleet_counts, daily_fleet_sketches
from sensorlake.plans import driving
from tests.support import values, query_views

EXACT_COUNTS_SQL = """
    SELECT grain, period_no, count(*), count(DISTINCT veh_id), count(DISTINCT trip)
    FROM (
        SELECT *, unnest(['day', 'week', 'all']) AS grain,
            unnest([floor(day_num), floor(day_num / 7), 0]) AS period_no
        FROM history WHERE day_num IS NOT NULL)
    GROUP BY ALL"""


def assert_close_counts(estimated, exact):
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimate_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimate_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_fleet_counts_are_within_error_bounds(spark, any_dir):
    estimated = values(driving.approx_fleet_counts(spark, any_dir))
    assert_close_counts(estimated, sorted(query_views(EXACT_COUNTS_SQL, any_dir)))


def test_large_fleet_sketches_are_compact_and_mergeable(spark):
    day = F.col("id") % 3
    samples = spark.range(900_000).select(
        day.cast("double").alias("day_num"),
        F.when(day < 2, F.col("id") % 100_000).alias("veh_id"),
        F.col("id").alias("trip"),
    )
    sketches = daily_fleet_sketches(samples)
    assert sketches.agg(F.max(F.length("trips"))).first()[0] < 17_000
    assert_close_counts(
        values(approx_fleet_counts(sketches)),
        [
            ("all", 0, 900_000, 100_000, 900_000),
            ("day", 0, 300_000, 100_000, 300_000),
            ("day", 1, 300_000, 100_000, 300_000),
            ("day", 2, 300_000, 0, 300_000),
            ("week", 0, 900_000, 100_000, 900_000),
        ],
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    moving_samples_sql = """
        UNPIVOT (SELECT veh_id, speed_kmh, engine_rpm FROM history
            WHERE veh_id IS NOT NULL AND speed_kmh > 0) ON speed_kmh, engine_rpm"""
    for veh_id, measure, value in sorted(
        query_views(moving_samples_sql, any_dir), key=lambda row: row[2]
    ):
        groups[veh_id, measure].append(value)
        groups[None, measure].append(value)

    result = values(driving.approx_vehicle_percentiles(spark, any_dir))
    assert len(result) == len(groups)
    for veh_id, measure, count, *estimates in result:
        sorted_values = groups[veh_id, measure]
        assert count == len(sorted_values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
