"""Column names and schemas for sensor samples and related tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each logger CSV header to its column name. Spelling and order match the source files.
HEADER_TO_COLUMN = {
    "DayNum": "day_num",
    "VehId": "veh_id",
    "Trip": "trip",
    "Timestamp(ms)": "timestamp_ms",
    "Latitude[deg]": "latitude",
    "Longitude[deg]": "longitude",
    "Vehicle Speed[km/h]": "speed_kmh",
    "MAF[g/sec]": "maf_g_sec",
    "Engine RPM[RPM]": "engine_rpm",
    "Absolute Load[%]": "absolute_load_pct",
    "OAT[DegC]": "outside_air_temp_c",
    "Fuel Rate[L/hr]": "fuel_rate_l_hr",
    "Air Conditioning Power[kW]": "ac_power_kw",
    "Air Conditioning Power[Watts]": "ac_power_w",
    "Heater Power[Watts]": "heater_power_w",
    "HV Battery Current[A]": "hv_battery_current_a",
    "HV Battery SOC[%]": "hv_battery_soc_pct",
    "HV Battery Voltage[V]": "hv_battery_voltage_v",
    "Short Term Fuel Trim Bank 1[%]": "short_term_fuel_trim_b1_pct",
    "Short Term Fuel Trim Bank 2[%]": "short_term_fuel_trim_b2_pct",
    "Long Term Fuel Trim Bank 1[%]": "long_term_fuel_trim_b1_pct",
    "Long Term Fuel Trim Bank 2[%]": "long_term_fuel_trim_b2_pct",
    "Elevation Raw[m]": "elevation_raw_m",
    "Elevation Smoothed[m]": "elevation_smoothed_m",
    "Gradient": "gradient",
    "Energy_Consumption": "energy_consumption",
    "Matchted Latitude[deg]": "matched_latitude",
    "Matched Longitude[deg]": "matched_longitude",
    "Match Type": "match_type",
    "Class of Speed Limit": "speed_limit_class",
    "Speed Limit[km/h]": "speed_limit_kmh",
    "Speed Limit with Direction[km/h]": "speed_limit_dir_kmh",
    "Intersection": "intersection",
    "Bus Stops": "bus_stops",
    "Focus Points": "focus_points",
}

RAW_HEADERS = tuple(HEADER_TO_COLUMN)
STANDARD_HEADER = ",".join(RAW_HEADERS)
SAMPLE_COLUMNS = tuple(HEADER_TO_COLUMN.values())

# Trip numbers are reused across vehicles, so a drive needs a composite key.
DRIVE_KEY = ("veh_id", "trip")
SAMPLE_KEY = (*DRIVE_KEY, "timestamp_ms")
ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")

TEXT_COLUMNS = ("intersection", "bus_stops", "focus_points")
READING_COLUMNS = tuple(
    name for name in SAMPLE_COLUMNS if name not in DRIVE_KEY + TEXT_COLUMNS
)


def _column_type(name: str) -> DataType:
    if name in DRIVE_KEY:
        return LongType()
    return StringType() if name in TEXT_COLUMNS else DoubleType()


SAMPLE_SCHEMA = StructType(
    [StructField(name, _column_type(name)) for name in SAMPLE_COLUMNS]
)

# Read raw fields as strings and cast each separately, so a malformed value affects only its field.
RAW_SCHEMA = StructType([StructField(header, StringType()) for header in RAW_HEADERS])

UPLOAD_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
        *SAMPLE_SCHEMA,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("report", StringType()),
        StructField("veh_id", LongType()),
        StructField("trip", LongType()),
        StructField("threshold", DoubleType()),
        StructField("day_min", LongType()),
        StructField("day_max", LongType()),
        StructField("row_limit", LongType()),
    ]
)
