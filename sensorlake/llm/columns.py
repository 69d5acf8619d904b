"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_COLUMN = "box"

_MAX_BIGINT = 2**63 - 1


def pack_payload(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in the ``PAYLOAD_COLUMN`` struct and add ``extra_cols`` beside it."""
    return rows.select(
        F.struct("*").alias(PAYLOAD_COLUMN),
        *(c.alias(name) for name, c in extra_cols.items()),
    )


def unpack_payload(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the payload columns and add ``results``, replacing any columns of the same name."""
    payload_cols = {
        name.lower(): F.col(PAYLOAD_COLUMN)[name].alias(name)
        for name in rows.schema[PAYLOAD_COLUMN].dataType.names
    }
    return rows.select(
        *(payload_cols | {name: c.alias(name) for name, c in results.items()}).values()
    )


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    packed = pack_payload(rows, result=struct_col)
    field_names = packed.schema["result"].dataType.names
    return unpack_payload(
        packed, **{name: F.col("result")[name] for name in field_names}
    )


def document_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return F.coalesce("doc_id", F.lit(_MAX_BIGINT))
