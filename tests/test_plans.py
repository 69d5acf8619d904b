"""Tests for physical plan properties such as pushdown, shuffle count and generated code size."""

import re

import pytest

from sensorlake.operators import behaviour, events, faults, fleet, trips, vehicles
from sensorlake.operators.cleaning import clean
from sensorlake.operators.landing_checks import parse_lines
from sensorlake.sources.store import day_partition_value
from sensorlake.sources.tables import read_history, read_landing_lines
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def history(spark, fleet_dir):
    return read_history(spark, fleet_dir)


@pytest.mark.parametrize(
    ("report", "parameters", "pushed"),
    [
        (vehicles.vehicle_summary, {"veh_id": 8}, "EqualTo(veh_id,8)"),
        (vehicles.vehicle_last_position, {"veh_id": 8}, "EqualTo(veh_id,8)"),
        (trips.trip_summary, {"trip": 8}, "EqualTo(trip,8)"),
        (trips.trip_timeline, {"trip": 8}, "EqualTo(trip,8)"),
        (events.speeding_events, {}, "GreaterThan(speed_kmh,80.0)"),
        (events.speeding_events, {"day_max": 5}, "LessThanOrEqual(day_num,5.0)"),
        (events.high_rpm_driving, {}, "GreaterThan(engine_rpm,3500.0)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    history, report, parameters, pushed
):
    plan = get_physical_plan(report(history, **parameters))
    assert pushed in re.search(r"PushedFilters: .*", plan)[0]
    assert re.search(r"ReadSchema: .*", plan)[0].count(",") < 6


@pytest.mark.parametrize(
    "operator",
    [
        trips.trip_summary,
        trips.trip_segments,
        trips.trip_timeline,
        faults.sampling_gaps,
        faults.gps_jumps,
        behaviour.speeding_episodes,
    ],
)
def test_unskewed_trips_are_shuffled_once(history, operator):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_physical_plan(operator(history)))) == 1
    )


def test_fleet_summary_scans_input_once(history):
    assert get_physical_plan(fleet.fleet_summary(history)).count("ReadSchema") == 1


def test_top_n_report_avoids_global_sort(history):
    assert "TakeOrderedAndProject" in get_physical_plan(events.speeding_events(history))


def test_filter_on_parsed_fields_does_not_reparse_line(spark, fleet_dir):
    samples_df = parse_lines(read_landing_lines(spark, fleet_dir))
    assert get_physical_plan(clean(samples_df)).count("split(") == 1


@pytest.mark.parametrize(
    "rows",
    [
        lambda spark, data_dir: clean(read_history(spark, data_dir)).withColumn(
            "day", day_partition_value()
        ),
        lambda spark, data_dir: parse_lines(read_landing_lines(spark, data_dir)),
    ],
    ids=["cleaning", "typing CSV fields"],
)
def test_codegen_for_wide_rows_stays_within_jit_method_size_limit(
    spark, fleet_dir, rows
):
    generated_code = get_physical_plan(rows(spark, fleet_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000
