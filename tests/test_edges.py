"""Boundary tests with hand-computed results, using values at and around each job's thresholds.

Each case defines a job, a few synthetic input rows and the expected output. As in ``test_jobs``,
the selected cases run concurrently.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest
from pyspark.sql.types import StructType

from sensorlake import maintenance
from sensorlake.operators import (
    behaviour,
    energy,
    events,
    faults,
    fleet,
    landing_checks,
    maps,
    quality,
)
from sensorlake.schema import LINE_SCHEMA, RAW_HEADERS, SAMPLE_SCHEMA, UPLOAD_SCHEMA
from tests.support import (
    HEADER,
    assert_rows,
    make_drive,
    make_line_rows,
    make_df,
    upload,
    values,
)

KM_PER_DEGREE = 6371 * math.pi / 180
AIR_GRAMS_PER_FUEL_LITRE = 14.7 * 740
NAN = math.nan


class EdgeCase(NamedTuple):
    job: Callable
    rows: list[dict]
    expected: list[tuple]
    schema: StructType = SAMPLE_SCHEMA


def make_northbound_positions(*offsets_km):
    return {"latitude": [1 + km / KM_PER_DEGREE for km in offsets_km], "longitude": 1.0}


def make_fuel_trim_drive(day_num, short_term_trim, count=30):
    readings = {
        "short_term_fuel_trim_b1_pct": [short_term_trim] * count,
        "long_term_fuel_trim_b1_pct": 4,
    }
    return make_drive(
        day_num=day_num, engine_rpm=800, short_term_fuel_trim_b2_pct=1, **readings
    )


def make_drive_with_anomalies(day_num, anomalous_count, normal_count):
    return make_drive(
        day_num=day_num, maf_g_sec=[None] * anomalous_count + [1] * normal_count
    )


def drift_between_vehicles(samples):
    history_df = samples.where("veh_id = 1")
    uploads_df = samples.where("veh_id = 2")
    return quality.sensor_drift(history_df, uploads_df, ["speed_kmh", "engine_rpm"])


def speed_profile(samples):
    return quality.column_profile(samples, ["speed_kmh", "gradient"])


CASES = [
    EdgeCase(
        behaviour.speeding_episodes,
        make_drive(
            timestamp_ms=[0, 0, 10_000, 20_001, 21_000, 22_000],
            speed_kmh=[0, 81, 85, 90, 80, 99],
        ),
        [
            (1, 1, 1, 0, 10_000, 2, 85, 83),
            (1, 1, 2, 20_001, 20_001, 1, 90, 90),
            (1, 1, 3, 22_000, 22_000, 1, 99, 99),
        ],
    ),
    EdgeCase(
        behaviour.idling_episodes,
        make_drive(
            1, 1, 10_000, speed_kmh=0, engine_rpm=700, maf_g_sec=[1, 3, -1, None]
        )
        + make_drive(1, 2, 9_999, speed_kmh=0, engine_rpm=[700] * 4)
        + make_drive(1, 3, 10_001, speed_kmh=0, engine_rpm=[700] * 4)
        + make_drive(1, 4, 10_000, speed_kmh=0, engine_rpm=[0] * 4),
        [(1, 1, 0, 30_000, 4, 60 / AIR_GRAMS_PER_FUEL_LITRE)],
    ),
    EdgeCase(
        behaviour.harsh_events,
        make_drive(
            timestamp_ms=[0, 1000, 2000, 7000, 12_001, 13_001, 14_001],
            speed_kmh=[0, 12, 0.5, 60.5, 250, 238, 251],
        ),
        [
            (1, 1, 1000, "acceleration", 0, 12, 12),
            (1, 1, 7000, "acceleration", 0.5, 60.5, 12),
            (1, 1, 13_001, "braking", 250, 238, -12),
        ],
    ),
    EdgeCase(
        behaviour.sustained_high_rpm,
        make_drive(
            1,
            1,
            timestamp_ms=[0, 1, 2, 10_000],
            speed_kmh=9,
            engine_rpm=[3501, 3500, 1, 4000],
        )
        + make_drive(1, 2, timestamp_ms=[0, 1, 10_001], speed_kmh=9, engine_rpm=4000)
        + make_drive(1, 3, speed_kmh=[0, 9, 9], engine_rpm=4000),
        [(1, 1, 4, 2, 1, 10_000), (1, 3, 3, 2, 1, 2000)],
    ),
    EdgeCase(
        behaviour.posted_limit_violations,
        make_drive(
            speed_kmh=[50, 52, 56, 0, -1], speed_limit_kmh=50, speed_limit_dir_kmh=0
        )
        + make_drive(speed_kmh=[60], speed_limit_kmh=50, speed_limit_dir_kmh=70),
        [(1, 50, 4, 2, 0.5, 1, 6, 4), (1, 70, 1, 0, 0, 0, None, None)],
    ),
    EdgeCase(
        behaviour.timeline_resample,
        make_drive(
            timestamp_ms=[500, 10_500, 20_501, 21_000], speed_kmh=[5, 105, 1, 7]
        ),
        [(1, 1, second, 10 * second, True) for second in range(1, 11)]
        + [(1, 1, 21, 7, False)],
    ),
    EdgeCase(
        energy.fuel_economy,
        make_drive(
            1,
            1,
            10_000,
            maf_g_sec=[2, 3, None, 4],
            **make_northbound_positions(0, 0.69, 1.39, 1.5),
        )
        + make_drive(
            1,
            2,
            timestamp_ms=[0, 2000, 12_001],
            maf_g_sec=0,
            **make_northbound_positions(0, 0.099, 0.2),
        ),
        [
            (
                1,
                1,
                1,
                0.69,
                20 / AIR_GRAMS_PER_FUEL_LITRE,
                2000 / AIR_GRAMS_PER_FUEL_LITRE / 0.69,
            ),
            (1, 2, 1, 0.099, 0, None),
        ],
    ),
    EdgeCase(
        energy.measured_fuel,
        make_drive(
            timestamp_ms=[0, 10_000, 20_001],
            maf_g_sec=[2, 3, -1],
            fuel_rate_l_hr=[36, 72, 9],
        )
        + make_drive(2, maf_g_sec=[None]),
        [
            (1, 10, 5 / AIR_GRAMS_PER_FUEL_LITRE, 20 / AIR_GRAMS_PER_FUEL_LITRE, 0.1),
            (2, 0, None, None, None),
        ],
    ),
    EdgeCase(
        energy.battery_energy,
        make_drive(
            timestamp_ms=[0, 0, 10_000, 15_000, 25_001],
            hv_battery_current_a=[-100, 9, 50, -70, 1],
            hv_battery_voltage_v=360,
        )
        + make_drive(2, hv_battery_current_a=[100, 1], hv_battery_voltage_v=360),
        [(1, 1, 4, 0.1, 0.025, 0.25), (2, 1, 2, 0, 0.01, None)],
    ),
    EdgeCase(
        energy.charging_stops,
        [
            row
            for trip, day, soc_pct in (
                (9, 1, 40),
                (2, 1.5, 45),
                (3, 2, 49.9),
                (4, 2, 90),
            )
            for row in make_drive(1, trip, day_num=[day], hv_battery_soc_pct=soc_pct)
        ],
        [(1, 2, 9, 40, 45, 12)],
    ),
    EdgeCase(
        energy.climate_load,
        make_drive(
            outside_air_temp_c=[-1, -5, 0, 5],
            ac_power_w=[0, None, None, None],
            ac_power_kw=[9, 0.5, None, None],
            heater_power_w=[None, None, 0, None],
        ),
        [(-5, 2, 1, 250, None, 0.5), (0, 1, 1, None, 0, 0)],
    ),
    EdgeCase(
        energy.energy_by_speed_and_slope,
        make_drive(
            speed_kmh=[0, 9.9, 10, 10],
            gradient=[0.01, -0.01, 0.011, -0.011],
            energy_consumption=[0, -2, 3, -4],
            engine_rpm=0,
            hv_battery_soc_pct=50,
        ),
        [
            ("electric", 0, "flat", 2, -1, 0.5),
            ("electric", 10, "up", 1, 3, 0),
            ("electric", 10, "down", 1, -4, 1),
        ],
    ),
    EdgeCase(
        faults.sampling_gaps,
        make_drive(timestamp_ms=[0, 0, 1000, 3000, 13_000, 23_001])
        + make_drive(2, timestamp_ms=[0]),
        [(1, 1, 4, 6000, 10_001, 1, 10_001)],
    ),
    EdgeCase(
        faults.gps_jumps,
        make_drive(step_ms=3_600_000, **make_northbound_positions(0, 249.9, 500)),
        [(1, 1, 7_200_000, 3_600_000, 250.1, 250.1)],
    ),
    EdgeCase(
        faults.stuck_speed_runs,
        make_drive(
            step_ms=60_000, speed_kmh=[7] * 10 + [-1] + [7] * 10 + [8] * 19 + [0] * 20
        ),
        [(1, 1, 0, 1_200_000, 20, 7)],
    ),
    EdgeCase(
        faults.fuel_trim_faults,
        make_fuel_trim_drive(6.9, 6)
        + make_fuel_trim_drive(7, 7)
        + make_fuel_trim_drive(14, 7, count=29)
        + make_fuel_trim_drive(-1, -14)
        + make_fuel_trim_drive(21, -15),
        [
            (1, 0, 1, 30, 10, 0, "ok"),
            (1, 1, 1, 30, 11, 1, "lean"),
            (1, 2, 1, 29, 11, 1, "too_few"),
            (1, -1, 1, 30, -10, 0, "ok"),
            (1, 3, 1, 30, -11, 1, "rich"),
        ],
    ),
    EdgeCase(
        faults.rolling_anomaly_rate,
        [
            row
            for day_spec in (
                (0.5, 5, 15),
                (7.5, 5, 5),
                (15, 0, 4),
                (16, 4, 0),
                (24, 0, 1),
                (25, 5, 0),
            )
            for row in make_drive_with_anomalies(*day_spec)
        ],
        [
            (1, 0, 20, 5, 0.25, 0, None, False),
            (1, 7, 10, 5, 0.5, 20, 0.25, False),
            (1, 15, 4, 0, 0, 0, None, False),
            (1, 16, 4, 4, 1, 4, 0, False),
            (1, 24, 1, 0, 0, 0, None, False),
            (1, 25, 5, 5, 1, 1, 0, True),
        ],
    ),
    EdgeCase(
        maps.road_speed_grid,
        make_drive(
            latitude=-0.0005, longitude=0.0015, speed_kmh=[-1, *range(0, 100, 5)]
        ),
        [(-1, 1, 20, 1, 47.5, 80, 0.05, 0.15)],
    ),
    EdgeCase(
        maps.origin_destination_flows,
        make_drive(1, 1, 1000, latitude=[1.005, 2.005], longitude=-0.005)
        + make_drive(1, 2, 4000, latitude=[1.005, 2.005, 91], longitude=-0.005)
        + make_drive(2, latitude=[1.005], longitude=-0.005),
        [(100, -1, 200, -1, 2, 1, 2.5)],
    ),
    EdgeCase(
        maps.daily_position_snapshots,
        make_drive(day_num=[0.9, 0.1], latitude=[1, 2], longitude=1)
        + make_drive(2, day_num=[8.5], latitude=3, longitude=1),
        [(1, day, 1, 1, day) for day in range(7)] + [(2, 8, 3, 1, 0)],
    ),
    EdgeCase(
        maps.map_feature_speeds,
        make_drive(
            speed_kmh=[0, 30, -1],
            focus_points=[" École;école ;;", "ÉCOLE", "x"],
            bus_stops=" ",
        ),
        [("focus_point", "école", 2, 1, 15, 0.5)],
    ),
    EdgeCase(
        speed_profile,
        make_drive(speed_kmh=[None, NAN, -math.inf, -1, 5]),
        [("speed_kmh", 1, 1, 1, 2, -1, 5, 2, 3), ("gradient", 5, 0, 0, 0, *[None] * 4)],
    ),
    EdgeCase(
        quality.sensor_coverage,
        make_drive(
            engine_rpm=[1, None],
            hv_battery_soc_pct=[None, 0],
            latitude=0,
            longitude=[0, NAN],
        )
        + make_drive(2, engine_rpm=[0], speed_kmh=-1),
        [(1, 2, 0.5, 0, 0.5, 0, 0.5, "hybrid"), (2, 1, 0, 1, 1, 0, 0, "unknown")],
    ),
    EdgeCase(
        quality.cleaning_impact,
        make_drive(
            speed_kmh=[0, -1],
            energy_consumption=0,
            maf_g_sec=[-1, AIR_GRAMS_PER_FUEL_LITRE],
        )
        + make_drive(1, 2, speed_kmh=[10]),
        [(1, 3, 1, 2, 1, 3, 0, 1, None)],
    ),
    EdgeCase(
        quality.sample_conflicts,
        make_drive(
            timestamp_ms=[0, 0, 1, 1, 2, None, None],
            speed_kmh=[NAN, None, 1, None, 1, 1, 2],
            bus_stops=list("aaaAaaa"),
        ),
        [(1, 1, 0, 2, 1, []), (1, 1, 1, 2, 2, ["speed_kmh", "bus_stops"])],
    ),
    EdgeCase(
        drift_between_vehicles,
        make_drive(1, speed_kmh=[1, 2, 2, 3], engine_rpm=5)
        + make_drive(2, speed_kmh=[2, 4, NAN]),
        [("speed_kmh", 4, 2, 2, 3, 0.5), ("engine_rpm", 4, 0, 5, None, None)],
    ),
    EdgeCase(
        quality.upload_lateness,
        upload(
            make_drive(day_num=[8, 7.5, 11, 9, None], timestamp_ms=0), landed_day=10
        ),
        [(date(2024, 1, 11), 1, 5, 1, 1, 36, 60)],
        UPLOAD_SCHEMA,
    ),
    EdgeCase(
        quality.map_match_quality,
        make_drive(
            matched_latitude=1,
            matched_longitude=1,
            **make_northbound_positions(*[0] * 18, 0.0499, 0.0501),
        )
        + make_drive(
            match_type=[2],
            latitude=1,
            longitude=1,
            matched_latitude=0,
            matched_longitude=0,
        ),
        [(None, None, 20, 20, 5, 49.9, 1), (2, None, 1, 0, None, None, 0)],
    ),
    EdgeCase(
        fleet.fleet_rollup,
        make_drive(day_num=[6.9, 7], speed_kmh=[80, 82])
        + make_drive(None, 2, day_num=[7], maf_g_sec=AIR_GRAMS_PER_FUEL_LITRE),
        [
            ("vehicle_week", 1, 0, 1, 1, 1, 0, 80, None),
            ("vehicle_week", 1, 1, 1, 1, 1, 1, 82, None),
            ("vehicle_week", None, 1, 1, 0, 1, 0, None, 1),
            ("vehicle", 1, None, 2, 1, 1, 1, 81, None),
            ("vehicle", None, None, 1, 0, 1, 0, None, 1),
            ("week", None, 0, 1, 1, 1, 0, 80, None),
            ("week", None, 1, 2, 1, 2, 1, 82, 1),
            ("fleet", None, None, 3, 1, 2, 1, 81, 1),
        ],
    ),
    EdgeCase(
        fleet.vehicle_scorecard,
        make_drive(
            1, speed_kmh=[80, 81, 0], engine_rpm=[3500, 3501, 9000], speed_limit_kmh=0
        )
        + make_drive(2, speed_kmh=[50, 51], speed_limit_kmh=50)
        + make_drive(3, speed_kmh=[9] * 4),
        [
            (1, 2, 0.5, 0.5, 0, 0.5, 1, 2),
            (2, 2, 0, 0, 0.5, 0.5, 1, 2),
            (3, 4, 0, 0, 0, 0, 3, 0),
        ],
    ),
    EdgeCase(
        events.daily_top_speeders,
        [
            {"veh_id": veh_id, "day_num": 0.5, "speed_kmh": 81}
            for veh_id in (4, 4, 3, 2, 1)
        ]
        + make_drive(day_num=[2.0**62, 2.0**62, 1e300], speed_kmh=[80, 90, 95]),
        [
            (0, 1, 4, 2, 81, 0.4),
            (0, 2, 1, 1, 81, 0.2),
            (0, 3, 2, 1, 81, 0.2),
            (2**62, 1, 1, 1, 90, 1),
            (None, 1, 1, 1, 95, 1),
        ],
    ),
    EdgeCase(
        landing_checks.header_audit,
        make_line_rows(
            {
                "a": [" ", f"﻿{HEADER}", "1", "", HEADER],
                "b": [HEADER.replace("Trip", "trip")],
                "c": [f"{HEADER},x"],
                "d": [",".join(reversed(RAW_HEADERS))],
            }
        ),
        [
            ("a", 2, [], [], "ok"),
            ("b", 0, ["Trip"], ["trip"], "missing_columns"),
            ("c", 0, [], ["x"], "extra_columns"),
            ("d", 0, [], [], "reordered"),
        ],
        LINE_SCHEMA,
    ),
    EdgeCase(
        landing_checks.infer_column_types,
        make_line_rows(
            {"f": ["a,b,c,d", " +4 ,1,1", "a,b,c,d", '-5,NaN,"1,5",', ",2e3"]}
        ),
        [
            ("f", 1, "a", 2, "integer"),
            ("f", 2, "b", 3, "double"),
            ("f", 3, "c", 2, "string"),
            ("f", 4, "d", 0, "string"),
        ],
        LINE_SCHEMA,
    ),
    EdgeCase(
        landing_checks.reuploaded_files,
        make_line_rows({"a": "hxy", "b": "Hx y", "c": "hyx", "d": "hxxY", "e": "h"}),
        [("a", 2, "a", 0), ("b", 2, "a", 2), ("c", 2, "c", 2), ("d", 3, "d", 2)],
        LINE_SCHEMA,
    ),
]
CASES_BY_JOB_NAME = {case.job.__name__: case for case in CASES}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(case):
        return values(case.job(make_df(spark, case.rows, case.schema)))

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_case, CASES_BY_JOB_NAME[name]) for name in job_names
        }


@pytest.mark.parametrize("name", CASES_BY_JOB_NAME)
def test_job_returns_expected_rows(results, name):
    assert_rows(results[name].result(), CASES_BY_JOB_NAME[name].expected)


def test_trip_summary_refresh_orders_late_row_between_stored_rows(spark, tmp_path):
    stored_rows = make_drive(
        2, 1, speed_kmh=1, **make_northbound_positions(0, 1)
    ) + make_drive(2, 2, speed_kmh=[5])
    history_df = make_df(spark, stored_rows)
    late_rows = make_drive(
        1, 1, timestamp_ms=500, speed_kmh=1.015, **make_northbound_positions(3)
    )
    table = maintenance.trip_summary_table(spark, str(tmp_path))
    maintenance.build_trip_summaries(history_df, table)
    maintenance.refresh_trip_summaries(
        history_df, make_df(spark, late_rows + [{"trip": 3}]), table
    )
    assert values(table.read()) == [
        (1, "updated", 3, 1, 0, 1000, 5, 1.01),
        (2, "untouched", 1, 2, 0, 0, None, 5),
        (3, "new", 1, *[None] * 5),
    ]
