"""Stable pagination of raw records, so clients can read the history without gaps or overlap."""

import base64
import json
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.functions.readings import nullify_non_finite_readings
from sensorlake.parameters import MAX_PAGE_ROWS, PAGE_ROWS, validate_limit
from sensorlake.schema import SAMPLE_COLUMNS, SAMPLE_KEY, SAMPLE_SCHEMA
from sensorlake.skew.ordering import with_row_index_by_key

_TIE_BREAKERS = tuple(name for name in SAMPLE_COLUMNS if name not in SAMPLE_KEY)
RECORD_ORDER = (*SAMPLE_KEY, *_TIE_BREAKERS)


class Cursor(NamedTuple):
    """Keyset pagination cursor: the last record returned and the number of its copies returned."""

    record: Row
    copies_seen: int

    def token(self) -> str:
        """Encode the cursor as a URL-safe token that a client can store and send back."""
        payload = json.dumps([self.record.asDict(), self.copies_seen])
        return base64.urlsafe_b64encode(payload.encode()).decode()

    @classmethod
    def from_token(cls, token: str) -> Self:
        """Decode a cursor from its ``token``."""
        record, copies_seen = json.loads(base64.urlsafe_b64decode(token))
        return cls(Row(**record), copies_seen)


def record_pages(samples: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Assign every record a 1-based ``page_no`` and ``row_in_page``.

    Records are ordered by vehicle, trip and time, then by all other columns, so the pages don't
    depend on the input's partitioning or row order.
    """
    validate_limit(page_rows, MAX_PAGE_ROWS)
    records = nullify_non_finite_readings(samples.select(*SAMPLE_COLUMNS))
    return with_row_index_by_key(
        records, SAMPLE_KEY, _TIE_BREAKERS, "row_index"
    ).select(
        (F.floor(F.col("row_index") / page_rows) + 1).alias("page_no"),
        (F.col("row_index") % page_rows + 1).cast("int").alias("row_in_page"),
        *SAMPLE_COLUMNS,
    )


def records_page(
    samples: DataFrame, after: Cursor | None = None, limit: int = PAGE_ROWS
) -> DataFrame:
    """Return the page that follows a cursor, using a top-k query instead of a full sort."""
    validate_limit(limit, MAX_PAGE_ROWS)
    records = nullify_non_finite_readings(samples.select(*SAMPLE_COLUMNS))
    if after is not None:
        records = _records_after(records, after, limit)
    return records.orderBy(*RECORD_ORDER).limit(limit)


def next_cursor(page: Sequence[Row], after: Cursor | None = None) -> Cursor:
    """Return the cursor at the end of a non-empty page that was fetched with cursor ``after``."""
    last_record = page[-1]
    previous_copies = (
        after.copies_seen if after is not None and after.record == last_record else 0
    )
    return Cursor(last_record, previous_copies + page.count(last_record))


def _records_after(records: DataFrame, cursor: Cursor, limit: int) -> DataFrame:
    if cursor.record.veh_id is not None:
        # Implied by the struct comparison below, but this predicate can be pushed down to the scan.
        records = records.where(F.col("veh_id") >= cursor.record.veh_id)
    fields = (SAMPLE_SCHEMA[name] for name in RECORD_ORDER)
    last_record = F.struct(
        *(F.lit(cursor.record[f.name]).cast(f.dataType).alias(f.name) for f in fields)
    )
    copies = records.where(F.struct(*RECORD_ORDER) == last_record)
    remaining_copies = min(limit, max(0, copies.count() - cursor.copies_seen))
    return records.where(F.struct(*RECORD_ORDER) > last_record).unionByName(
        copies.limit(remaining_copies)
    )
