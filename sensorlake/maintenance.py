"""Batch maintenance jobs for stored tables. Each is idempotent and safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorlake.functions.readings import (
    finite,
    all_present,
    nullify_non_finite_readings,
)
from sensorlake.operators.cleaning import clean, is_clean, rejection_reason
from sensorlake.operators.landing_checks import validate_lines, parse_lines
from sensorlake.operators.trips import TRACK_ORDER, trip_totals
from sensorlake.schema import (
    ARRIVAL_ORDER,
    DRIVE_KEY,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    SAMPLE_SCHEMA,
    UPLOAD_SCHEMA,
)
from sensorlake.session import checkpoint, checkpoint_and_aggregate
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join
from sensorlake.sources.published import KeyedTable, PlainTable
from sensorlake.sources.store import LINEAGE_COLUMNS, SampleStore, day_partition_value


def dropped_samples_table(spark: SparkSession, path: str) -> PlainTable:
    """Return the table of samples dropped by ``backfill``, with the reason in ``outcome``."""
    schema = StructType([*SAMPLE_SCHEMA, StructField("outcome", StringType())])
    return PlainTable(spark, path, schema)


def keyless_uploads_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table where ``merge_uploads`` writes upload lines with an incomplete key."""
    return KeyedTable(spark, path, UPLOAD_SCHEMA, ["file_name", "line_no"])


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of lines rejected by ``load_with_quarantine``, each with its ``reason``."""
    schema = "file_name string, line_no bigint, reason string, line_text string"
    return KeyedTable(spark, path, schema, ["file_name", "line_no"])


def trip_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the trip summary table; ``status`` records how a refresh last changed each row."""
    schema = (
        "trip bigint, status string, samples bigint, veh_id bigint,"
        " start_time double, end_time double, distance_km double, avg_speed double"
    )
    return KeyedTable(spark, path, schema, ["trip"])


def backfill(history: DataFrame, store: SampleStore, dropped_table: PlainTable) -> None:
    """Rebuild the store from the raw history and record dropped rows with their rejection reason."""
    outcome = rejection_reason(finite("energy_consumption"), finite("speed_kmh"))
    dropped_table.replace(
        nullify_non_finite_readings(history.where(~is_clean())).withColumn(
            "outcome", outcome
        )
    )
    store.replace(clean(history))


def load_with_quarantine(
    lines: DataFrame, store: SampleStore, quarantine: KeyedTable
) -> None:
    """Parse valid CSV lines, append them to the store, and quarantine the invalid ones.

    Each line is stored exactly once, even if its file is reloaded or split across loads.
    """
    validated, file_name_range = checkpoint_and_aggregate(
        validate_lines(lines), F.array(F.min("file_name"), F.max("file_name"))
    )
    quarantine.upsert(validated.where(F.col("reason").isNotNull()))
    # File names start with their upload time, so this range filter skips other nightly loads.
    loaded = store.loaded_lines().where(F.col("file_name").between(*file_name_range))
    valid_lines = validated.where(F.col("reason").isNull())
    store.append_lines(
        parse_lines(lookup_join(valid_lines, loaded, loaded.columns, "left_anti"))
    )


def compact(store: SampleStore) -> None:
    """Compact each day partition into a few sorted files, deduplicating on all sample columns.

    Partitions without new appends are not read. Among duplicates, the latest arrival is kept.
    """
    value_columns = [name for name in SAMPLE_COLUMNS if name not in SAMPLE_KEY]

    def deduplicate(df: DataFrame) -> DataFrame:
        # A plain aggregation would first sort all the wide rows that a task reads from its files.
        deduplicated = SkewAwareGroups.of(df, SAMPLE_KEY).collapse(
            *value_columns, origin=F.max(F.struct(*LINEAGE_COLUMNS))
        )
        return deduplicated.rows().select("*", "origin.*")

    store.rewrite(deduplicate)


def _get_latest_uploads(uploads: DataFrame, keyless_table: KeyedTable) -> DataFrame:
    """Return the latest upload per sample; upsert lines with incomplete keys into ``keyless_table``."""
    has_key = all_present(*SAMPLE_KEY)
    arrival_order = F.struct(*ARRIVAL_ORDER)
    # Each line with an incomplete key forms its own group, so a single scan produces both outputs.
    latest = checkpoint(
        nullify_non_finite_readings(uploads)
        .groupBy(*SAMPLE_KEY, F.when(~has_key, arrival_order))
        .agg(F.max_by(F.struct(*UPLOAD_SCHEMA.names), arrival_order).alias("newest"))
        .select("newest.*")
    )
    keyless_table.upsert(latest.where(~has_key))
    return latest.where(has_key)


def _plan_upserts(latest_uploads: DataFrame, store: SampleStore) -> DataFrame:
    """Return the uploads that are not superseded by a stored row, each with its ``action``.

    ``days`` lists the partitions that hold stored rows with the same key.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    candidates = store.read_around(latest_uploads.select(*DRIVE_KEY).distinct()).where(
        all_present(*SAMPLE_KEY)
    )
    stored_keys = candidates.select(*SAMPLE_KEY, *ARRIVAL_ORDER, "day")
    matched_keys = (
        lookup_join(
            stored_keys, latest_uploads.select(*SAMPLE_KEY), SAMPLE_KEY, "left_semi"
        )
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.max(arrival_order).alias("newest"),
            F.collect_set(F.struct("day")).alias("days"),
        )
    )
    is_new = F.col("newest").isNull()
    return checkpoint(
        latest_uploads.join(matched_keys, list(SAMPLE_KEY), "left")
        .where(is_new | (arrival_order >= F.col("newest")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("replaced"))
    )


def merge_uploads(
    uploads: DataFrame, store: SampleStore, keyless_table: KeyedTable
) -> None:
    """Upsert late and corrected uploads into the store, keeping the latest version of each sample.

    An upserted row replaces all stored rows with the same vehicle, trip and timestamp, in any day
    partition, and its ``action`` is either ``replaced`` or ``inserted``. Merged rows retain their
    arrival order columns, so the result is independent of merge order. Only the partitions of the
    uploaded drives are scanned, and only those that gain or lose a row are rewritten.
    """
    upserts = _plan_upserts(_get_latest_uploads(uploads, keyless_table), store)

    def apply_upserts(stored: DataFrame) -> DataFrame:
        replaced_keys = upserts.where(F.col("action") == "replaced").select(*SAMPLE_KEY)
        unchanged = lookup_join(stored, replaced_keys, SAMPLE_KEY, "left_anti")
        return unchanged.unionByName(upserts, allowMissingColumns=True)

    target_partition = F.struct(day_partition_value().alias("day"))
    affected_partitions = upserts.select(
        F.inline(F.array_append(F.coalesce("days", F.array()), target_partition))
    )
    store.rewrite(
        apply_upserts,
        {day for (day,) in affected_partitions.distinct().collect()},
        incoming=upserts,
    )


def build_trip_summaries(history: DataFrame, table: KeyedTable) -> None:
    """Rebuild the trip summary table from the full history."""
    table.replace(trip_totals(history).withColumn("status", F.lit("untouched")))


def refresh_trip_summaries(
    history: DataFrame, uploads: DataFrame, table: KeyedTable
) -> None:
    """Recompute the trips affected by the uploads, interleaving late rows with stored ones.

    ``history`` must contain all samples the table was built from, including earlier uploads. The
    ``status`` of a recomputed trip is ``updated`` if it exists in the history, otherwise ``new``.
    """
    columns = (*DRIVE_KEY, *TRACK_ORDER, "speed_kmh")
    affected_trips = uploads.select("trip").distinct()
    stored = history.where(all_present("trip")).select(*columns)
    affected_history = checkpoint(
        lookup_join(stored, affected_trips, ["trip"], "left_semi")
    )
    existing_trips = affected_history.select(
        "trip", F.lit("updated").alias("status")
    ).distinct()
    summaries = trip_totals(affected_history.unionByName(uploads.select(*columns)))
    table.upsert(
        summaries.join(existing_trips, "trip", "left").fillna({"status": "new"})
    )
