"""Backfill a new streaming table by replaying archived uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import shuffle_partitions, unique_work_folder
from sensorlake.sources.folders import HadoopPath
from sensorlake.streaming.live import StreamingTable, stream_uploads

_ROWS_PER_STATE_PARTITION = 1_000_000


def _assign_replay_batches(uploads: DataFrame, waves: int) -> DataFrame:
    """Add a sortable ``wave`` label, bucketing by quantiles of the distinct ingestion times."""
    ingestion_us = F.unix_micros("landed_at")
    quantiles = [i / waves for i in range(1, waves + 1)]
    [upper_bounds] = (
        uploads.select("landed_at")
        .distinct()
        .agg(F.percentile_approx(ingestion_us, quantiles))
        .first()
    )
    batch_index = sum(
        ((ingestion_us > bound).cast("int") for bound in upper_bounds or ()), F.lit(0)
    )
    return uploads.withColumn("wave", F.lpad(batch_index.cast("string"), 6, "0"))


def _state_partition_count(uploads: DataFrame) -> int:
    """Size state partitions by row count and cores, capped at the shuffle partition count."""
    spark = uploads.sparkSession
    min_partitions = uploads.count() // _ROWS_PER_STATE_PARTITION
    return min(
        shuffle_partitions(spark),
        max(min_partitions, spark.sparkContext.defaultParallelism),
    )


def replay(uploads: DataFrame, job: StreamingTable, waves: int = 3) -> DataFrame:
    """Replay archived uploads through a new job in ingestion order, and return its result.

    The archive is split into ``waves`` batches by ingestion time. The job resumes from its
    checkpoint for each batch, as a scheduled run would.
    """
    spark = uploads.sparkSession
    work_dir = HadoopPath(spark, unique_work_folder(spark, "replay"))
    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    _assign_replay_batches(uploads, waves).write.partitionBy("wave").parquet(
        staging_dir.path
    )

    input_dir.make_folder()
    stream_df = stream_uploads(spark, input_dir.path)
    num_partitions = _state_partition_count(uploads)
    for batch_dir in sorted(
        name for name in staging_dir.child_names() if name.startswith("wave=")
    ):
        (staging_dir / batch_dir).move_to(input_dir / batch_dir)
        job.start(stream_df, state_partitions=num_partitions).awaitTermination()
    return job.read()
