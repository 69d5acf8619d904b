"""Base classes and helpers for tables maintained incrementally from a stream of uploads."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.schema import UPLOAD_SCHEMA
from sensorlake.session import shuffling_over
from sensorlake.sources.landing import FILE_STREAM_OPTIONS
from sensorlake.sources.published import MicroBatch, KeyedTable, PublishedTable
from sensorlake.streaming.batches import start_foreach_batch


class StreamingTable(ABC):
    """A streaming job that stores its checkpoint, state and output under ``folder``."""

    table: PublishedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, uploads: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch to the job's tables; must be idempotent."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self,
        uploads: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval`` it stops once it has caught up.

        Every batch writes files for each of the ``state_partitions``, which defaults to the
        session's shuffle partition count. The count cannot change after the first start.
        """
        checkpoint = f"{self.folder}/checkpoint"
        stream_df = self.transform(uploads)
        with shuffling_over(uploads.sparkSession, state_partitions):
            return start_foreach_batch(
                stream_df, self._take, checkpoint, interval, self.output_mode
            )

    def _take(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if self.table.includes(batch):
            # The table will skip this replay, but Spark's state only advances if the batch is run.
            batch_df.write.format("noop").mode("append").save()
        self.write(batch_df, batch)


class StreamingAggregate(StreamingTable):
    """A stateful streaming aggregation that upserts the groups updated by each batch."""

    table: KeyedTable
    output_mode = "update"

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(batch_df, batch)


def stream_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream typed uploads from the Parquet files in ``input_dir``, in arrival order."""
    return (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(input_dir)
    )


def deduplicate_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate a stream of keys, emitting each key in the batch where it first appears.

    A streaming ``dropDuplicates`` has no partial aggregation, so it shuffles every duplicate of a
    key to one task. Deduplicating each Arrow batch first provides that map-side step.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return keys.mapInArrow(deduplicate_batches, keys.schema).dropDuplicates()
