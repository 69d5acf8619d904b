"""Validate a batch of report requests and build responses for single-vehicle and trip reports.

Each vehicle or trip report is computed once, however often it is requested, and only the final
results are joined back to the requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import finite, all_present
from sensorlake.operators.trips import (
    TIMELINE_COLUMNS,
    TIMELINE_SOURCE_COLUMNS,
    TRACK_ORDER,
    trip_summary,
    trip_timeline_rows,
)
from sensorlake.operators.vehicles import vehicle_last_position, vehicle_summary
from sensorlake.parameters import MAX_EVENT_LIMIT, MAX_TIMELINE_LIMIT, TIMELINE_LIMIT
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.joins import fan_out_responses, lookup_join

VEHICLE_REPORTS = ("vehicle_summary", "last_position")
TRIP_REPORTS = ("trip_summary", "trip_timeline")
LIST_REPORTS = ("speeding", "high_rpm")
THRESHOLD_REPORTS = ("fleet_summary", *LIST_REPORTS)


def _is_invalid_request() -> Column:
    """Check whether a request is missing a required parameter or has one out of range."""
    report = F.col("report")
    limit = F.col("row_limit")
    is_invalid = (
        (report.isin(*VEHICLE_REPORTS) & F.col("veh_id").isNull())
        | (report.isin(*TRIP_REPORTS) & F.col("trip").isNull())
        | (report.isin(*THRESHOLD_REPORTS) & (finite("threshold") < 0))
        | (report.isin(*LIST_REPORTS) & ~limit.between(1, MAX_EVENT_LIMIT))
        | ((report == "trip_timeline") & ~limit.between(1, MAX_TIMELINE_LIMIT))
    )
    return F.coalesce(is_invalid, F.lit(False))


def valid_requests(requests: DataFrame, report: str, **defaults: float) -> DataFrame:
    """Return the valid requests for one report, filling missing parameters from ``defaults``."""
    report_requests = requests.where(
        (F.col("report") == report) & ~_is_invalid_request()
    )
    return report_requests.withColumn("threshold", finite("threshold")).fillna(defaults)


def _known_entity_ids(samples: DataFrame) -> DataFrame:
    """Return the distinct vehicle and trip ``id`` values that have data for each report ``kind``."""

    def build_entity_key(kind: str, id_column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(id_column).alias("id"))

    entity_keys = F.array(
        F.when(all_present(*DRIVE_KEY), build_entity_key("vehicle_summary", "veh_id")),
        F.when(F.col("located"), build_entity_key("last_position", "veh_id")),
        build_entity_key("trip", "trip"),
    )
    return (
        samples.groupBy(*DRIVE_KEY)
        .agg(F.bool_or(all_present("latitude", "longitude")).alias("located"))
        .select(F.inline(entity_keys))
        .dropna()
        .distinct()
    )


def request_outcomes(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify each request as ``unknown_report``, ``invalid``, ``not_found`` or ``ok``.

    An empty ranked list is still ``ok``; ``not_found`` only applies to vehicles and trips.
    """
    report = F.col("report")
    is_trip_report = report.isin(*TRIP_REPORTS)
    is_vehicle_report = report.isin(*VEHICLE_REPORTS)
    is_unknown = ~(is_trip_report | is_vehicle_report | report.isin(*THRESHOLD_REPORTS))
    classified_requests = requests.select(
        "request_id",
        F.when(is_unknown, "unknown_report")
        .when(_is_invalid_request(), "invalid")
        .alias("refusal"),
        F.when(is_trip_report, "trip").when(is_vehicle_report, report).alias("kind"),
        F.when(is_trip_report, F.col("trip"))
        .when(is_vehicle_report, F.col("veh_id"))
        .alias("id"),
    )
    known_ids = _known_entity_ids(samples).withColumn("found", F.lit(True))
    not_found = F.when(F.col("kind").isNotNull() & F.col("found").isNull(), "not_found")
    outcome = F.coalesce("refusal", not_found, F.lit("ok")).alias("outcome")
    return lookup_join(classified_requests, known_ids, ["kind", "id"], "left").select(
        "request_id", outcome
    )


def vehicle_summary_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return a response for every ``vehicle_summary`` request whose vehicle is found."""
    report_requests = valid_requests(requests, "vehicle_summary").select(
        "request_id", "veh_id"
    )
    return _join_responses(report_requests, vehicle_summary(samples), "veh_id")


def last_position_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return a response for every ``last_position`` request whose vehicle has a position."""
    report_requests = valid_requests(requests, "last_position").select(
        "request_id", "veh_id"
    )
    return _join_responses(report_requests, vehicle_last_position(samples), "veh_id")


def trip_summary_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return a response for every ``trip_summary`` request whose trip is found."""
    report_requests = valid_requests(requests, "trip_summary").select(
        "request_id", "trip"
    )
    trip_samples = _filter_requested_trips(
        samples.select(*DRIVE_KEY, *TRACK_ORDER, "speed_kmh"), report_requests
    )
    return _join_responses(report_requests, trip_summary(trip_samples), "trip")


def timeline_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return timelines for valid ``trip_timeline`` requests, one row per request and sample."""
    report_requests = valid_requests(
        requests, "trip_timeline", row_limit=TIMELINE_LIMIT
    )
    report_requests = report_requests.select("request_id", "trip", "row_limit")
    trip_samples = _filter_requested_trips(
        samples.select("trip", *TIMELINE_SOURCE_COLUMNS), report_requests
    )
    responses = fan_out_responses(
        report_requests,
        trip_timeline_rows(trip_samples, limit=MAX_TIMELINE_LIMIT),
        "trip",
        "seq_no",
    )
    return responses.select("request_id", "seq_no", "trip", *TIMELINE_COLUMNS)


def _filter_requested_trips(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter samples to the requested trips, to avoid shuffling and sorting the rest."""
    return checkpoint(
        lookup_join(samples, requests.select("trip").distinct(), ["trip"], "left_semi")
    )


def _join_responses(
    requests: DataFrame, responses: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(requests, responses, [join_key]).select(
        "request_id", *responses.columns
    )
