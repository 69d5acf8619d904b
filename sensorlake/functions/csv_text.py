"""Column expressions for parsing CSV lines and fields from potentially malformed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import MAX_EXACT_DOUBLE
from sensorlake.schema import DRIVE_KEY, READING_COLUMNS, TEXT_COLUMNS

# Placeholders that the data loggers write for missing readings.
NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_NUMERIC_CHARS_PATTERN = r"^[ 0-9eE+.-]++\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BIGINT_UPPER_BOUND = float(2**63)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Strip the byte order mark (BOM) that some exporters write at the start of a file."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into any number of fields; ``from_csv`` would need the count in advance."""
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(matches, _unquote)).otherwise(
        F.split(line, ",")
    )


def with_fields(df: DataFrame, line_col: str) -> DataFrame:
    """Add a ``fields`` array column by splitting the CSV line in ``line_col``."""
    # Spark would inline a plain projection into each downstream filter, repeating the split.
    return df.withColumn("fields", F.explode(F.array(split_fields(F.col(line_col)))))


def parse_number(field: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces as a double.

    Any other input returns null. A plain cast would also accept ``12f`` or hexadecimal numbers.
    """
    return F.when(field.rlike(_NUMERIC_CHARS_PATTERN), field).try_cast("double")


def is_decimal(field: Column) -> Column:
    """Return whether the field is a decimal with optional sign, exponent and surrounding spaces."""
    return parse_number(field).isNotNull()


def is_integer(field: Column) -> Column:
    """Return whether the field consists of digits with an optional sign and surrounding spaces."""
    return field.rlike(_INTEGER_PATTERN)


def _parse_reading(name: str) -> Column:
    """Parse like ``parse_number``, but also return null if the value overflows a double."""
    cast_sql = f"try_cast(if(`{name}` RLIKE r'{_NUMERIC_CHARS_PATTERN}', `{name}`, NULL) AS double)"
    # Filtering an array parses the field only once. It also keeps a line's thirty readings out of
    # whole-stage codegen, whose single method would be too long for the JVM to compile.
    return F.expr(
        f"get(filter(array({cast_sql}), number -> abs(number) < double('inf')), 0)"
    )


def _parse_id(name: str) -> Column:
    """Parse a whole number such as ``7`` or ``7.0`` as a bigint; return null for anything else.

    Only ids that exceed double precision use the slower decimal cast.
    """
    field = F.col(name)
    number = field.try_cast("double")
    exact = field.try_cast("decimal(38,18)")
    return (
        F.when(~field.rlike(_NUMERIC_CHARS_PATTERN), None)
        .when(
            F.abs(number) < MAX_EXACT_DOUBLE,
            F.when(number % 1 == 0, number.cast("bigint")),
        )
        .when(
            F.abs(number) <= _BIGINT_UPPER_BOUND,
            F.when(exact % 1 == 0, exact.try_cast("bigint")),
        )
    )


def cast_sample_columns(df: DataFrame) -> DataFrame:
    """Cast string sample columns to their schema types, nulling only the malformed fields."""
    return df.withColumns(
        {name: _parse_id(name) for name in DRIVE_KEY}
        | {name: _parse_reading(name) for name in READING_COLUMNS}
        | {name: F.when(F.col(name) != "", F.col(name)) for name in TEXT_COLUMNS}
    )
