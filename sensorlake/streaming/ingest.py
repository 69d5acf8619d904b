"""Streaming ingestion of CSV files from a landing directory into the store as clean rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.cleaning import is_clean
from sensorlake.sources.folders import HadoopPath
from sensorlake.sources.published import MicroBatch
from sensorlake.sources.raw_csv import stream_raw
from sensorlake.sources.store import SampleStore
from sensorlake.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1
TRIGGER_INTERVAL = "30 seconds"
BACKLOG_FILES_PER_BATCH = 10_000


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = FILES_PER_BATCH,
    interval: str | None = TRIGGER_INTERVAL,
    run_no: int | None = None,
) -> StreamingQuery:
    """Start and return the ingestion query. Each file is stored exactly once across restarts.

    Stored rows are tagged with their source ``file_name`` and, if given, this run's ``run_no``.
    """
    for folder in (landing, store, checkpoint):
        HadoopPath(spark, folder).make_folder()
    target = SampleStore(spark, store)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        log.info(
            "batch %d added %d rows to %s",
            batch.number,
            target.append(batch_df, batch),
            store,
        )

    samples = stream_raw(spark, landing, files_per_batch).where(is_clean())
    with_run_no = samples.withColumn("run_no", F.lit(run_no).cast("int"))
    return start_foreach_batch(with_run_no, write_batch, checkpoint, interval)


def ingest_backlog(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = BACKLOG_FILES_PER_BATCH,
    run_no: int | None = None,
) -> None:
    """Ingest all available files, in batches large enough to saturate a cluster, then stop."""
    start_ingest(
        spark,
        landing,
        store,
        checkpoint,
        files_per_batch=files_per_batch,
        interval=None,
        run_no=run_no,
    ).awaitTermination()
