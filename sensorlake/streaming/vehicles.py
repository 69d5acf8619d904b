"""Streaming tables with one row per vehicle or drive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.engine import count_rule_violations, estimated_fuel_l
from sensorlake.functions.geo import km_from_previous, is_valid_position
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import finite, all_present
from sensorlake.operators.cleaning import is_clean
from sensorlake.operators.drives import gps_fixes
from sensorlake.schema import DRIVE_KEY, SAMPLE_KEY
from sensorlake.session import checkpoint_and_aggregate
from sensorlake.skew.joins import lookup_join
from sensorlake.sources.published import MicroBatch, KeyedTable, MultipartTable
from sensorlake.streaming.live import (
    StreamingAggregate,
    StreamingTable,
    deduplicate_keys,
)


class LastPositions(StreamingAggregate):
    """Each vehicle's latest valid position by event time; an older row never overwrites it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "veh_id bigint, day_num double, timestamp_ms double,"
            " latitude double, longitude double, speed_kmh double"
        )
        self.table = KeyedTable(spark, f"{folder}/positions", schema, ["veh_id"])

    def transform(self, uploads: DataFrame) -> DataFrame:
        speed = finite("speed_kmh").alias("speed_kmh")
        position = F.struct("day_num", "timestamp_ms", "latitude", "longitude", speed)
        return (
            uploads.where(
                all_present("veh_id", "day_num", "timestamp_ms") & is_valid_position()
            )
            .groupBy("veh_id")
            .agg(F.max(position).alias("newest"))
            .select("veh_id", "newest.*")
        )


class VehicleSummaries(StreamingAggregate):
    """Per-vehicle summary of the clean uploads, updated incrementally without rereading batches.

    Streaming aggregations don't support exact distinct counts. Instead, the samples are unioned
    with one extra row per drive when it first appears, and counting those gives the exact number
    of trips.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "veh_id bigint, samples bigint, total_trips bigint, avg_speed double,"
            " avg_rpm double, estimated_fuel double, anomalies bigint"
        )
        self.table = KeyedTable(spark, f"{folder}/summaries", schema, ["veh_id"])

    def transform(self, uploads: DataFrame) -> DataFrame:
        valid_df = uploads.where(all_present("veh_id") & is_clean())
        new_drives = deduplicate_keys(
            valid_df.where(all_present("trip")).select(*DRIVE_KEY)
        )
        samples = valid_df.select(
            "veh_id",
            "speed_kmh",
            "engine_rpm",
            "maf_g_sec",
            count_rule_violations().alias("anomalies"),
        )
        return (
            samples.unionByName(new_drives, allowMissingColumns=True)
            .groupBy("veh_id")
            .agg(
                F.count("speed_kmh").alias("samples"),
                F.count("trip").alias("total_trips"),
                round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed"),
                round_half_up(F.avg(finite("engine_rpm")), 1).alias("avg_rpm"),
                round_half_up(estimated_fuel_l(), 4).alias("estimated_fuel"),
                F.sum("anomalies").alias("anomalies"),
            )
            .where(F.col("total_trips") > 0)
        )


class DriveDistances(StreamingTable):
    """GPS distance per drive, updated at a cost that doesn't grow with the stream's history.

    Each batch writes its GPS fixes as a separate part, along with each drive's last fix, which
    holds the drive's running totals. Spark's state store tracks which parts contain each drive.
    In-order fixes extend a drive from its last fix; a late fix triggers a recompute from its parts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        distance_schema = (
            "veh_id bigint, trip bigint, fixes bigint, start_time double, end_time double,"
            " distance_km double"
        )
        fix_schema = (
            f"{distance_schema}, timestamp_ms double, latitude double, longitude double"
        )
        self.table = KeyedTable(
            spark, f"{folder}/distances", distance_schema, DRIVE_KEY
        )
        self.fixes = MultipartTable(spark, f"{folder}/fixes", fix_schema)

    def transform(self, uploads: DataFrame) -> DataFrame:
        # In a streaming query this is the batch timestamp, which is stable across replays.
        part_id = F.unix_millis(F.current_timestamp()).alias("part")
        valid_df = uploads.where(all_present(*SAMPLE_KEY) & is_valid_position())
        fixes = valid_df.select(*SAMPLE_KEY, "latitude", "longitude", part_id)
        drive_parts = fixes.groupBy(*DRIVE_KEY).agg(
            F.collect_set("part").alias("parts")
        )
        return fixes.unionByName(drive_parts, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df, part_id = checkpoint_and_aggregate(batch_df, F.max("part"))
        if part_id is None:
            return
        new_fixes = batch_df.where(F.col("parts").isNull()).drop("parts")
        drive_parts = batch_df.select(
            *DRIVE_KEY, F.array_remove("parts", part_id).alias("parts")
        )
        stored_fixes = self._earlier_fixes(
            new_fixes, drive_parts.where(F.size("parts") > 0)
        )
        totals = {name: F.max(name) for name in ("fixes", "start_time", "distance_km")}
        last_fixes = (
            gps_fixes(
                stored_fixes.unionByName(new_fixes, allowMissingColumns=True), **totals
            )
            .with_previous("latitude", "longitude")
            .agg(
                fixes=F.sum(F.coalesce("fixes", F.lit(1))),
                start_time=F.min(F.coalesce("start_time", "timestamp_ms")),
                end_time=F.max("timestamp_ms"),
                distance_km=F.sum(
                    F.coalesce("distance_km", km_from_previous(), F.lit(0.0))
                ),
                latitude=F.max_by("latitude", "timestamp_ms"),
                longitude=F.max_by("longitude", "timestamp_ms"),
            )
            .withColumn("timestamp_ms", F.col("end_time"))
        )
        self.fixes.add_part(
            last_fixes.unionByName(new_fixes, allowMissingColumns=True), part_id
        )
        self.table.upsert(
            self.fixes.read_parts([part_id]).where(F.col("fixes").isNotNull()), batch
        )

    def _earlier_fixes(self, new_fixes: DataFrame, drive_parts: DataFrame) -> DataFrame:
        """Return each drive's last stored fix, or all its fixes if a new one is not after it."""
        first_new_times = new_fixes.groupBy(*DRIVE_KEY).agg(
            F.min("timestamp_ms").alias("first_new")
        )
        latest_parts = drive_parts.join(first_new_times, list(DRIVE_KEY)).withColumn(
            "part", F.array_max("parts")
        )
        last_fixes, any_late = checkpoint_and_aggregate(
            self._stored(latest_parts)
            .where(F.col("fixes").isNotNull())
            .withColumn("is_late", F.col("first_new") <= F.col("end_time")),
            F.bool_or("is_late"),
        )
        resume_fixes = last_fixes.where(~F.col("is_late")).select(
            *self.fixes.schema.names
        )
        if not any_late:
            return resume_fixes
        recompute_parts = last_fixes.where("is_late").select(
            *DRIVE_KEY, F.explode("parts").alias("part")
        )
        return resume_fixes.unionByName(
            self._stored(recompute_parts).where("fixes IS NULL").drop("part")
        )

    def _stored(self, lookup_keys: DataFrame) -> DataFrame:
        """Join (drive, ``part``) keys to their stored rows, reading only the referenced parts."""
        lookup_keys, part_ids = checkpoint_and_aggregate(
            lookup_keys, F.collect_set("part")
        )
        return lookup_join(
            self.fixes.read_parts(part_ids), lookup_keys, [*DRIVE_KEY, "part"]
        )
