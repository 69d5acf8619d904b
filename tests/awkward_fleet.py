"""Generate a small fleet dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupted lines. It covers skew from one long trip and one
heavily duplicated row, nulls and non-finite values, values exactly on thresholds, positions at
the pole and the date line, and a variety of malformed CSV files.
"""

import math
import random

import pyarrow.parquet as pq

from sensorlake.schema import (
    HEADER_TO_COLUMN,
    RAW_HEADERS,
    READING_COLUMNS,
    SAMPLE_COLUMNS,
)
from tests.support import (
    EPOCH,
    HEADER,
    TABLE_SCHEMAS,
    make_arrow_table,
    make_line_rows,
    upload,
)

START_POSITIONS = [(38.2, -44.25)] * 4 + [
    (0.0, 0.0),
    (-12.0, 179.9995),
    (89.9995, 10.0),
]
LABELS = [None] * 4 + [
    "",
    " Main St ",
    "MAIN ST",
    "Ñandú",
    'a, "b"',
    "x;X; y;;",
    "back\\slash",
]
REPORTS = [
    "vehicle_summary",
    "last_position",
    "trip_summary",
    "trip_timeline",
    "fleet_summary",
]


def _generate_drive(rng, veh_id, trip, num_samples, day_num):
    lat, lon = rng.choice(START_POSITIONS)
    north, east = rng.choice([(1, 0), (0, 1), (1, 1), (-1, 1)])
    timestamp_ms = rng.choice([0, 0, -2500, 290_000])
    speed = 50.0
    rpm = 2000.0
    for _ in range(num_samples):
        timestamp_ms += rng.choice(
            [1000] * 12 + [0, 400, 1500.5, 3000, 5000, 5000, 10_000, 10_001]
        )
        if rng.random() < 0.08:
            speed = rng.choice(
                [0.0, 0.0, 20.0, 50.0, 62.0, 80.0, 80.5, 92.0, 131.25, 250.0]
            )
            rpm = rng.choice(
                [0.0, 800.0, 800.0, 3500.0, 3600.5, 4800.0, 6000.0, 6001.0]
            )
        lat = min(90.0, lat + north * speed / 300_000)
        lon = (lon + east * speed / 300_000 + 180) % 360 - 180
        yield {name: float(rng.randint(-12, 40)) for name in READING_COLUMNS} | {
            "day_num": day_num,
            "veh_id": veh_id,
            "trip": trip,
            "timestamp_ms": float(timestamp_ms),
            "latitude": rng.choice([lat] * 40 + [91.0, lat - 1]),
            "longitude": lon,
            "matched_latitude": lat
            - rng.choice([0.00001, 0.0002, 0.0006]) * rng.random(),
            "matched_longitude": lon,
            "speed_kmh": rng.choice([speed] * 60 + [-1.0, 255.0]),
            "engine_rpm": rpm,
            "gradient": rng.choice([-0.02, -0.01, 0.0, 0.01, 0.02]),
            "match_type": rng.choice([0.0, -0.0, 1.0]),
            "speed_limit_class": rng.choice([0.0, -1.0]),
            "speed_limit_kmh": rng.choice([0.0, 50.0, 80.0]),
            "speed_limit_dir_kmh": rng.choice([-1.0, 62.0]),
            "intersection": rng.choice(LABELS),
            "bus_stops": rng.choice(LABELS),
            "focus_points": rng.choice(LABELS),
        }


def _corrupt_row(rng, row):
    row = dict(row)
    for name in SAMPLE_COLUMNS:
        if rng.random() < 0.02:
            bad_values = (
                [None, math.nan, math.inf, -math.inf]
                if name in READING_COLUMNS
                else [None]
            )
            row[name] = rng.choice(bad_values)
    return row


def _generate_samples(rng, num_drives, days):
    rows = list(_generate_drive(rng, 7, 1, 25 * num_drives, days[0]))
    for _ in range(num_drives):
        trip_key = rng.choice([7, 7, -3, 0, 1, 2, 3, 4, 2**40]), rng.randint(1, 40)
        rows += _generate_drive(
            rng, *trip_key, rng.choice([1, 2, 30, 60, 90]), rng.choice(days)
        )
    rows = [_corrupt_row(rng, row) for row in rows]
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, num_drives)] + [
        rows[5]
    ] * (10 * num_drives)
    rows += [
        {},
        {"veh_id": 90, "speed_kmh": 99.0},
        {"veh_id": 91, "trip": 91},
        {"trip": 92},
    ]
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng, history):
    rows = _generate_samples(rng, 15, [20.0, 20.002, 21.5, 22.0, 23.25]) + rng.sample(
        history, 200
    )
    rows += [
        row | {"day_num": 3.5, "speed_kmh": 1.0} for row in rng.sample(history, 30)
    ]
    rows += [row | {"veh_id": 500} for row in rng.sample(rows, 40)]
    rng.shuffle(rows)
    arrival_days = [20.5, 22.0, 22.0, 22.75, 23.0, 23.999, 24.5]
    return [
        line
        for i, day in enumerate(arrival_days)
        for line in upload(rows[i :: len(arrival_days)], day, f"{'zéa'[i % 3]} {i}.csv")
    ]


def _format_random_field(rng, value):
    if value is None:
        return rng.choice(["", '""'])
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"' if "," in value else value
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}[str(value)]
    if rng.random() < 0.004:
        return rng.choice(
            ["N/A", '"12,5"', "12f", "0x1p3", " ", "1e", "7.5", "Infinity", " NaN"]
        )
    alternate_formats = [f" {value} ", f"{value:+}", f"{value:.15E}", f'"{value}"']
    return rng.choice([f"{value}"] * 8 + alternate_formats)


def _generate_landing_lines(rng):
    rows = iter(_generate_samples(rng, 10, [30.5, 31.0]))

    def make_csv_lines(headers, num_rows):
        columns = [HEADER_TO_COLUMN.get(header, "gradient") for header in headers]
        data_rows = [next(rows) for _ in range(num_rows)]
        return [",".join(headers)] + [
            ",".join(_format_random_field(rng, row.get(name)) for name in columns)
            for row in data_rows
        ]

    base_lines = make_csv_lines(RAW_HEADERS, 250)
    truncated_line = base_lines[3][:40].replace('"', "")
    overlong_line = base_lines[4] + ",x,y"
    malformed_lines = [
        "",
        "   ",
        HEADER,
        "logger restarted",
        truncated_line,
        overlong_line,
    ]
    return make_line_rows(
        {
            "a plain.csv": base_lines + malformed_lines + base_lines[1:4],
            "b+100%[1]é.csv": ["", "  "] + base_lines[:20],
            "c copy.csv": base_lines[:10] + [""] + base_lines[10:20],
            "d shuffled.csv": [HEADER] + base_lines[19:0:-1],
            "_marked.csv": ["\N{BYTE ORDER MARK}" + HEADER]
            + make_csv_lines(RAW_HEADERS, 20)[1:],
            "f reversed.csv": make_csv_lines(RAW_HEADERS[::-1], 20),
            "g short.csv": make_csv_lines(RAW_HEADERS[:9], 20),
            "h extra.csv": make_csv_lines(
                (*RAW_HEADERS, "Extra", "VehId", "Extra"), 20
            ),
            "i respelled.csv": make_csv_lines(
                [name.replace("Trip", " trip") for name in RAW_HEADERS], 20
            ),
            "j header only.csv": [HEADER],
            "k blank.csv": ["", " "],
        }
    )


def _generate_requests(rng):
    reports = REPORTS + ["speeding", "high_rpm"] * 2 + ["Speeding", " high_rpm", ""]
    thresholds = [
        None,
        math.nan,
        -math.inf,
        -1.0,
        0.0,
        62.0,
        80.0,
        91.5,
        3500.0,
        6000.0,
        1e9,
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": EPOCH,
            "report": rng.choice(reports),
            "veh_id": rng.choice([None, None, None, 7, 7, 0, -3, 90, 91, 404]),
            "trip": rng.choice([None, 1, 2, 3, 5, 8, 13, 92, 404]),
            "threshold": rng.choice(thresholds),
            "day_min": rng.choice([None, None, -1, 5, 6]),
            "day_max": rng.choice([None, None, 0, 5, 7]),
            "row_limit": rng.choice(
                [None, None, 0, 1, 3, 3, 20, 1000, 1001, 5000, 5001]
            ),
        }
        for request_id in range(400)
    ]


def write_tables(output_dir, **rows_by_table):
    """Write all four tables as Parquet files, leaving any unspecified table empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)


def write_extreme_value_fleet(output_dir, seed=2):
    """Write a fleet dataset in which some readings are extremely large or small doubles."""
    rng = random.Random(seed)
    extreme_values = [1e300, -1e300, 1.7e308, -1e19, 1e15, 5e-324]

    def inject_extreme_values(row):
        return row | {
            name: rng.choice(extreme_values)
            for name in READING_COLUMNS
            if rng.random() < 0.02
        }

    history = _generate_samples(rng, 20, [5.0, 6.5, 13.5])
    write_tables(
        output_dir,
        sensor_samples=map(inject_extreme_values, history),
        upload_samples=map(inject_extreme_values, _generate_uploads(rng, history)),
        report_requests=_generate_requests(rng),
    )


def write_edge_case_fleet(output_dir, seed=1):
    """Write all four tables of the edge-case fleet dataset."""
    rng = random.Random(seed)
    history = _generate_samples(
        rng, 50, [5.0, 5.0, 5.00002, 5.3, -0.5, 0.0, 6.999, 7.0, 12.25, 13.5]
    )
    write_tables(
        output_dir,
        sensor_samples=history,
        upload_samples=_generate_uploads(rng, history),
        landing_lines=_generate_landing_lines(rng),
        report_requests=_generate_requests(rng),
    )
