"""Streaming tables that filter uploads: deduplication, late-arriving rows and RPM alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import ingestion_date, rounded_event_time_ms
from sensorlake.functions.engine import is_moving
from sensorlake.functions.readings import is_above, all_present
from sensorlake.operators.cleaning import clean, is_clean
from sensorlake.parameters import HIGH_RPM
from sensorlake.schema import ARRIVAL_ORDER, DRIVE_KEY, SAMPLE_KEY, UPLOAD_SCHEMA
from sensorlake.session import checkpoint
from sensorlake.skew.joins import lookup_join
from sensorlake.skew.ordering import top_n_per_key
from sensorlake.skew.quantiles import distribution, quantile
from sensorlake.sources.published import MicroBatch, KeyedTable, PlainTable
from sensorlake.streaming.live import StreamingTable, deduplicate_keys

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"


class DeduplicatedUploads(StreamingTable):
    """Clean uploads, deduplicated by vehicle, trip and timestamp.

    Keys stay in Spark's state store indefinitely, since a duplicate may arrive weeks later.
    ``dropDuplicates`` alone would keep an arbitrary row per new key in a batch, so it only emits a
    marker row (``is_ticket``) for each new key, and the earliest-arriving row with that key is
    kept. Rows with an incomplete key are always kept.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PlainTable(spark, f"{folder}/store", UPLOAD_SCHEMA)

    def transform(self, uploads: DataFrame) -> DataFrame:
        # The state store compares bytes; adding 0.0 normalizes -0.0 to 0.0.
        normalized_ts = (F.col("timestamp_ms") + 0.0).alias("timestamp_ms")
        keys = uploads.where(is_clean() & all_present(*SAMPLE_KEY)).select(
            *DRIVE_KEY, normalized_ts
        )
        new_key_markers = deduplicate_keys(keys).withColumn("is_ticket", F.lit(True))
        clean_df = clean(uploads).withColumn("is_ticket", F.lit(False))
        return clean_df.unionByName(new_key_markers, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        arrival_order = F.when(~F.col("is_ticket"), F.struct(*ARRIVAL_ORDER))
        deduplicated_df = (
            batch_df.groupBy(
                *SAMPLE_KEY,
                F.when(~all_present(*SAMPLE_KEY), arrival_order).alias("keyless_line"),
            )
            .agg(
                F.min_by(F.struct(*UPLOAD_SCHEMA.names), arrival_order).alias("first"),
                F.bool_or("is_ticket").alias("has_ticket"),
            )
            .where(F.col("has_ticket") | F.col("keyless_line").isNotNull())
        )
        self.table.append(deduplicated_df.select("first.*"), batch)


class LateRows(StreamingTable):
    """Rows whose event time precedes that of a row their vehicle uploaded on an earlier date.

    The state is one row per vehicle: its last ingestion date, the maximum event time on that date
    (``clock``), and the high-water mark of event times on all earlier dates (``mark``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        late_schema = (
            f"{_LINE_KEY_SCHEMA}, veh_id bigint, trip bigint, behind_ms bigint"
        )
        progress_schema = "veh_id bigint, landed_on date, clock bigint, mark bigint"
        self.table = PlainTable(spark, f"{folder}/late", late_schema)
        self.progress = KeyedTable(
            spark, f"{folder}/progress", progress_schema, ["veh_id"]
        )

    def transform(self, uploads: DataFrame) -> DataFrame:
        time_cols = (
            ingestion_date().alias("landed_on"),
            rounded_event_time_ms().alias("clock"),
        )
        with_times = uploads.select("file_name", "line_no", *DRIVE_KEY, *time_cols)
        return with_times.where(all_present("veh_id", "clock"))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        watermarks = checkpoint(self._deliveries(batch_df))
        late_df = (
            lookup_join(batch_df, watermarks.drop("clock"), ["veh_id", "landed_on"])
            .where(F.col("clock") < F.col("mark"))
            .withColumn("behind_ms", F.try_subtract("mark", "clock"))
        )
        latest_progress = top_n_per_key(
            watermarks, ["veh_id"], [F.desc("landed_on")], 1, "age"
        ).drop("age")
        # Write late rows first: if the job fails in between, the replay sees the old watermarks.
        self.table.append(late_df.select(*self.table.schema.names), batch)
        self.progress.upsert(latest_progress, batch)

    def _deliveries(self, batch_df: DataFrame) -> DataFrame:
        """Compute ``clock`` and ``mark`` per batch vehicle, for its last stored and new dates."""
        stored_progress = self.progress.read().join(
            batch_df.select("veh_id").distinct(), "veh_id", "left_semi"
        )
        date_window = Window.partitionBy("veh_id").orderBy("landed_on")
        prev_max_event_time = F.max("clock").over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            stored_progress.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("veh_id", "landed_on")
            .agg(F.max("clock").alias("clock"), F.max("mark").alias("mark"))
            .withColumn(
                "mark", F.greatest(F.max("mark").over(date_window), prev_max_event_time)
            )
        )


def _filter_moving_rpm_samples(samples: DataFrame) -> DataFrame:
    return samples.where(
        all_present("veh_id") & is_moving() & is_above("engine_rpm", 0)
    )


def compute_rpm_limits(
    history: DataFrame, percentile: int = 99, min_samples: int = 50
) -> DataFrame:
    """Compute the exact RPM percentile while moving, for each vehicle with enough samples."""
    return (
        distribution(_filter_moving_rpm_samples(history), ["veh_id"], "engine_rpm")
        .where(F.col("value_count") >= min_samples)
        .agg(limit_rpm=quantile("engine_rpm", percentile))
    )


class RpmAlerts(StreamingTable):
    """Uploaded samples that exceed their vehicle's RPM limit, or the default if it has none."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_schema = f"{_LINE_KEY_SCHEMA}, veh_id bigint, engine_rpm double, limit_rpm double, basis string"
        self.table = PlainTable(spark, f"{folder}/alerts", alert_schema)
        self.limits = PlainTable(
            spark, f"{folder}/limits", "veh_id bigint, limit_rpm double"
        )

    def learn_limits(self, history: DataFrame) -> None:
        """Compute and store the RPM limits that subsequent batches are checked against."""
        self.limits.replace(compute_rpm_limits(history))

    def transform(self, uploads: DataFrame) -> DataFrame:
        return _filter_moving_rpm_samples(uploads).select(
            "file_name", "line_no", "veh_id", "engine_rpm"
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        limits = self.limits.read().withColumn("basis", F.lit("history"))
        alerts = (
            lookup_join(batch_df, limits, ["veh_id"], "left")
            .fillna({"limit_rpm": HIGH_RPM, "basis": "default"})
            .where(F.col("engine_rpm") > F.col("limit_rpm"))
        )
        self.table.append(alerts, batch)
