"""Spark session setup and helpers for materializing intermediate results in shared storage."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which slows down wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of each column expression doubles the number of Py4J calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state on disk so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("sensorlake")
    builder = builder.config(map=SESSION_DEFAULTS | dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


@contextmanager
def shuffling_over(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the shuffle partition count, if given, for queries started inside the context."""
    with _SHUFFLE_PARTITIONS_LOCK:
        original_partitions = shuffle_partitions(spark)
        spark.conf.set(PARTITIONS_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, original_partitions)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sensorlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, this compresses the data and allows column pruning on later reads.
    """
    folder = unique_work_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_and_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate an aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, aggregate.alias("value")))
    return checkpointed_df, observation.get["value"]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
