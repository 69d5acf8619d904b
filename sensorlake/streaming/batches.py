"""Helper for starting ``foreachBatch`` queries with exactly-once writes."""

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake.sources.folders import HadoopPath
from sensorlake.sources.published import MicroBatch


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn`` for each micro-batch: every ``interval``, or until caught up if it is None.

    After a failure Spark replays the last batch with the same ``MicroBatch`` identifier, which lets
    published tables skip it. A new checkpoint counts as a new stream.
    """

    @cache
    def get_query_id() -> str:
        metadata = HadoopPath(stream_df.sparkSession, checkpoint) / "metadata"
        return json.loads(metadata.read_text())["id"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, MicroBatch(get_query_id(), batch_id))

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
