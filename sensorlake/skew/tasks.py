"""Repartitioning by row count, to keep task size constant as the data grows.

Adaptive query execution coalesces shuffle partitions by compressed size. Sensor rows compress so
well that a coalesced task gets millions of them, and each sort and aggregate in it holds them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.sensorlake.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Beyond this, scheduling more tasks costs more than letting larger ones spill.
_MAX_TASKS = 100_000


def target_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, sized by ``target_rows_per_task``."""
    spark = df.sparkSession
    required_partitions = min(
        math.ceil(row_count / target_rows_per_task(spark)), _MAX_TASKS
    )
    if required_partitions <= 1:
        return df.repartition(*keys)
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return df.repartition(max(required_partitions, parallelism), *keys)
