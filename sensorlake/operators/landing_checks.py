"""Checks for landed CSV files, given as one row per line: ``file_name``, ``line_no``, ``line_text``.

Blank lines are ignored, and the first non-blank line of a file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.csv_text import (
    NON_FINITE_LITERALS,
    is_blank,
    is_decimal,
    is_integer,
    parse_number,
    split_fields,
    with_fields,
    cast_sample_columns,
    strip_byte_order_mark,
)
from sensorlake.operators.cleaning import rejection_reason
from sensorlake.schema import (
    DRIVE_KEY,
    RAW_HEADERS,
    SAMPLE_COLUMNS,
    STANDARD_HEADER,
    TEXT_COLUMNS,
)
from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join

_TYPES_BY_WIDTH = ("integer", "double", "string")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank(F.col("line_text")))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file; ``header`` is null if all of its lines are blank."""
    non_blank_line_no = F.when(~is_blank(F.col("line_text")), F.col("line_no"))
    return lines.groupBy("file_name").agg(
        F.min(non_blank_line_no).alias("header_no"),
        strip_byte_order_mark(F.min_by("line_text", non_blank_line_no)).alias("header"),
        F.greatest(F.count(non_blank_line_no) - 1, F.lit(0)).alias("data_lines"),
    )


def _split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the lines after each header into ``fields`` and add a ``repeats_header`` flag.

    The lookup only holds files that don't start with the standard header, to keep the join small.
    """
    nonstandard_headers = headers.where(
        (F.col("header_no") != 1) | (F.col("header") != STANDARD_HEADER)
    )
    repeats_header = strip_byte_order_mark(F.col("line_text")) == F.col("header")
    data_lines = (
        lookup_join(
            _drop_blank_lines(lines), nonstandard_headers, ["file_name"], "left"
        )
        .fillna({"header_no": 1, "header": STANDARD_HEADER})
        .where(F.col("line_no") > F.col("header_no"))
        .select(*lines.columns, repeats_header.alias("repeats_header"))
    )
    return with_fields(data_lines, "line_text")


def header_audit(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the fixed schema, so positional parsing won't misread it.

    Names must match exactly. The ``verdict`` is ``ok``, ``missing_columns``, ``extra_columns`` or
    ``reordered``, whichever applies first.
    """
    actual = F.coalesce(split_fields(F.col("header")), F.array())
    expected = F.lit(list(RAW_HEADERS))
    missing = F.array_except(expected, actual)
    verdict = (
        F.when(actual == expected, "ok")
        .when(F.size(missing) > 0, "missing_columns")
        .when(F.size(actual) > len(RAW_HEADERS), "extra_columns")
        .otherwise("reordered")
    )
    return _extract_headers(lines).select(
        "file_name",
        "data_lines",
        missing.alias("missing_headers"),
        F.filter(actual, lambda name: ~F.array_contains(expected, name)).alias(
            "unknown_headers"
        ),
        verdict.alias("verdict"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (integer, double or string) that fits each column of each file.

    Empty fields and repeated headers are ignored; a column with no values defaults to string.
    """
    headers = checkpoint(_extract_headers(lines))
    value = F.trim("field")
    type_rank = (
        F.when(is_integer(value), 0)
        .when(is_decimal(value) | value.isin(*NON_FINITE_LITERALS), 1)
        .otherwise(2)
    )
    widest_types = (
        _split_data_lines(lines, headers)
        .where(~F.col("repeats_header"))
        .select("file_name", F.posexplode_outer("fields").alias("place", "field"))
        .where(value != "")
        .groupBy("file_name", "place")
        .agg(F.count("*").alias("value_count"), F.max(type_rank).alias("width"))
    )
    header_names = F.posexplode(split_fields(F.col("header"))).alias(
        "place", "header_name"
    )
    return (
        headers.select("file_name", header_names)
        .join(widest_types, ["file_name", "place"], "left")
        .fillna({"value_count": 0, "width": _TYPES_BY_WIDTH.index("string")})
        .select(
            "file_name",
            (F.col("place") + 1).alias("field_no"),
            "header_name",
            "value_count",
            F.get(F.lit(list(_TYPES_BY_WIDTH)), "width").alias("inferred_type"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its first rejection ``reason``, or null if it is valid."""

    def parse_numeric_field(name: str) -> Column:
        return parse_number(F.get("fields", SAMPLE_COLUMNS.index(name)))

    def is_malformed_number(field: Column) -> Column:
        return ~(field.isin("", *NON_FINITE_LITERALS) | is_decimal(field))

    numeric_fields = F.slice("fields", 1, len(SAMPLE_COLUMNS) - len(TEXT_COLUMNS))
    veh_id, trip = map(parse_numeric_field, DRIVE_KEY)
    reason = (
        F.when(F.col("repeats_header"), "repeated_header")
        .when(F.size("fields") != len(SAMPLE_COLUMNS), "field_count")
        .when(F.exists(numeric_fields, is_malformed_number), "bad_number")
        .when((veh_id % 1 != 0) | (trip % 1 != 0), "bad_id")
        .otherwise(
            rejection_reason(
                parse_numeric_field("energy_consumption"),
                parse_numeric_field("speed_kmh"),
            )
        )
    )
    data_lines = _split_data_lines(lines, _extract_headers(lines))
    return data_lines.select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines by field position into typed samples with ``file_name`` and ``line_no``."""
    field_exprs = [
        f"get(fields, {i}) AS {name}" for i, name in enumerate(SAMPLE_COLUMNS)
    ]
    fields = with_fields(lines, "line_text").selectExpr(
        "file_name", "line_no", *field_exprs
    )
    return cast_sample_columns(fields)


def reuploaded_files(lines: DataFrame) -> DataFrame:
    """Detect full (``first_copy``) and partial (``seen_lines``) duplicates of earlier uploads.

    Lines are compared by their SHA-256 digests. A file's content hash is the XOR of the digests of
    its numbered lines, so it can be computed in parallel across tasks.
    """
    digest = F.sha2("line_text", 256).alias("digest")
    numbered_lines = checkpoint(
        SkewAwareGroups.of(
            _drop_blank_lines(lines).select("file_name", "line_no", digest),
            ["file_name"],
        )
        .order_by("line_no")
        .with_running_totals(place=F.lit(1))
        .rows()
        .where(F.col("place") > 1)
    )
    positional_hash = F.sha2(F.concat_ws(":", "place", "digest"), 256)
    hash_chunks = (
        F.conv(F.substring(positional_hash, start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    )
    file_hashes = checkpoint(
        numbered_lines.groupBy("file_name").agg(
            F.count("*").alias("data_lines"),
            F.array(*map(F.bit_xor, hash_chunks)).alias("content"),
        )
    )
    new_line_counts = (
        numbered_lines.groupBy("digest", "file_name")
        .count()
        .groupBy("digest")
        .agg(F.min(F.struct("file_name", "count")).alias("first"))
        .groupBy("first.file_name")
        .agg(F.sum("first.count").alias("new_lines"))
    )
    seen_lines = F.col("data_lines") - F.coalesce("new_lines", F.lit(0))
    return (
        SkewAwareGroups.of(file_hashes, ["data_lines", "content"])
        .with_aggregates(first_copy=F.min("file_name"))
        .rows()
        .join(new_line_counts, "file_name", "left")
        .select("file_name", "data_lines", "first_copy", seen_lines.alias("seen_lines"))
    )
