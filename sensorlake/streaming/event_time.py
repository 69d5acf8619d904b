"""Event-time streaming tables: sliding windows and driving sessions.

Both use only rows ingested at most ``MAX_DELAY_H`` hours after their event time. This filter
depends on the row alone, so results do not depend on how uploads are split into micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import (
    HOUR_MS,
    ingestion_time_ms,
    to_timestamp,
    rounded_event_time_ms,
)
from sensorlake.functions.readings import is_at_least, finite, all_present
from sensorlake.parameters import SPEEDING_KMH, validate_threshold
from sensorlake.session import checkpoint_and_aggregate
from sensorlake.sources.published import MicroBatch, KeyedTable
from sensorlake.streaming.live import StreamingAggregate, StreamingTable

MAX_DELAY_H = 72


def _filter_on_time(uploads: DataFrame) -> DataFrame:
    """Keep on-time rows that have a vehicle ID, and add their event time as ``taken_ms``."""
    is_on_time = (ingestion_time_ms() - rounded_event_time_ms()).between(
        0, MAX_DELAY_H * HOUR_MS
    )
    with_event_time = uploads.withColumn(
        "taken_ms", F.when(is_on_time, rounded_event_time_ms())
    )
    return with_event_time.where(all_present("veh_id", "taken_ms"))


class SpeedingWindows(StreamingAggregate):
    """Ten-minute windows, sliding every five minutes, in which a vehicle was speeding.

    Uploads arrive in ingestion order, so a watermark delay just above the allowed lateness evicts
    old state without ever dropping a row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPEEDING_KMH
    ):
        validate_threshold(threshold)
        super().__init__(spark, folder)
        self.threshold = threshold
        schema = (
            "veh_id bigint, window_start timestamp, samples bigint,"
            " speeding_records bigint, max_speed_kmh double"
        )
        self.table = KeyedTable(
            spark, f"{folder}/windows", schema, ["veh_id", "window_start"]
        )

    def transform(self, uploads: DataFrame) -> DataFrame:
        return (
            _filter_on_time(uploads.where(is_at_least("speed_kmh", 0)))
            .select(
                "veh_id", "speed_kmh", to_timestamp(F.col("taken_ms")).alias("taken_at")
            )
            .withWatermark("taken_at", f"{MAX_DELAY_H + 1} hours")
            .groupBy("veh_id", F.window("taken_at", "10 minutes", "5 minutes"))
            .agg(
                F.count("*").alias("samples"),
                F.count_if(F.col("speed_kmh") > self.threshold).alias(
                    "speeding_records"
                ),
                F.max("speed_kmh").alias("max_speed_kmh"),
            )
            .where(F.col("speeding_records") > 0)
            .withColumn("window_start", F.col("window.start"))
            .select(*self.table.schema.names)
        )


class DrivingSessions(StreamingTable):
    """Sessionize each vehicle's samples, splitting at gaps longer than ``gap_ms``.

    Spark's ``session_window`` would process all of a vehicle's rows in one task and would not emit
    open sessions. Instead, each batch is pre-aggregated to one interval per vehicle and ``gap_ms``
    time bucket, so the time range bounds their number. The intervals are then merged with nearby
    stored sessions. A stored session that is merged into an earlier one is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = 300_000):
        super().__init__(spark, folder)
        self.pause_ms = gap_ms
        schema = "veh_id bigint, start_ms bigint, end_ms bigint, samples bigint, max_speed_kmh double"
        self.table = KeyedTable(
            spark, f"{folder}/sessions", schema, ["veh_id", "start_ms"]
        )

    def transform(self, uploads: DataFrame) -> DataFrame:
        return _filter_on_time(uploads).select(
            "veh_id", "taken_ms", finite("speed_kmh").alias("speed_kmh")
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        intervals, earliest_ms = checkpoint_and_aggregate(
            batch_df.groupBy(
                "veh_id", F.floor(F.col("taken_ms") / self.pause_ms).alias("slot")
            ).agg(
                F.min("taken_ms").alias("start_ms"),
                F.max("taken_ms").alias("end_ms"),
                F.count("*").alias("samples"),
                F.max("speed_kmh").alias("max_speed_kmh"),
            ),
            F.min("start_ms"),
        )
        if earliest_ms is None:
            return
        cutoffs = intervals.groupBy("veh_id").agg(
            (F.min("start_ms") - self.pause_ms).alias("reach_ms")
        )
        stored_sessions = (
            self.table.read()
            .where(F.col("end_ms") >= earliest_ms - self.pause_ms)
            .join(cutoffs, "veh_id")
            .where(F.col("end_ms") >= F.col("reach_ms"))
            .withColumn("stored", F.lit(True))
        )
        merged = self._merge(
            stored_sessions.unionByName(intervals, allowMissingColumns=True)
        )
        self.table.upsert(merged, batch, deleted=~F.col("opens"))

    def _merge(self, intervals: DataFrame) -> DataFrame:
        is_stored = F.col("stored").isNotNull()
        vehicle_window = Window.partitionBy("veh_id").orderBy(
            "start_ms", is_stored.desc()
        )
        prev_end = F.max("end_ms").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.coalesce(
            F.col("start_ms") - prev_end > self.pause_ms, F.lit(True)
        )
        session_window = Window.partitionBy("veh_id", "session_no")
        return (
            intervals.withColumn("opens", is_session_start)
            .withColumn("session_no", F.count_if("opens").over(vehicle_window))
            .withColumns(
                {
                    "end_ms": F.max("end_ms").over(session_window),
                    "samples": F.sum("samples").over(session_window),
                    "max_speed_kmh": F.max("max_speed_kmh").over(session_window),
                }
            )
            .where(F.col("opens") | is_stored)
            .select(*self.table.schema.names, "opens")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "veh_id",
            to_timestamp(F.col("start_ms")).alias("session_start"),
            to_timestamp(F.col("end_ms")).alias("session_end"),
            "samples",
            "max_speed_kmh",
        )
