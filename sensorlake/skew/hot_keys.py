"""Detection and salting of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import shuffle_partitions
from sensorlake.skew.tasks import target_rows_per_task

HOT_KEY_ROWS_SETTING = "spark.sensorlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 200
_MAX_SALTS = 1024


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key may be treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


class KeySizeEstimate(NamedTuple):
    """A hot key predicate (None if no key is hot) and the estimated row count of all other keys."""

    is_hot: Column | None
    ordinary_rows: int


def estimate_key_sizes(df: DataFrame, keys: Sequence[str]) -> KeySizeEstimate:
    """Detect the hot values of ``keys`` and estimate the number of remaining rows.

    Group sizes are estimated by a single Spark job that samples only the key hashes. The estimate
    determines which of two exact plans a group uses and the task count, but never affects results.
    The number of hot keys is capped at the shuffle partition count, so the list is bounded and any
    group excluded by the cap is no larger than an average shuffle partition.
    """
    spark = df.sparkSession
    threshold = hot_key_threshold(spark)
    fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / min(threshold, target_rows_per_task(spark))
    )
    key_hash = F.xxhash64(*keys)
    # Hashes are never null, so a null key identifies the rollup's grand total, which sorts first.
    sampled_counts = dict(
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
        .where(F.col("key_hash").isNull() | (F.col("count") > threshold * fraction))
        .orderBy(F.desc("count"), "key_hash")
        .take(shuffle_partitions(spark) + 1)
    )
    sample_size = sampled_counts.pop(None, 0)
    is_hot = key_hash.isin(list(sampled_counts)) if sampled_counts else None
    return KeySizeEstimate(
        is_hot, round((sample_size - sum(sampled_counts.values())) / fraction)
    )


def hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of ``keys``, or None if there are none."""
    return estimate_key_sizes(df, keys).is_hot


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key."""
    return min(_MAX_SALTS, 4 * shuffle_partitions(spark))


def row_salt(df: DataFrame, num_salts: int) -> Column:
    """Compute a salt from each row's values and input partition ID.

    The partition ID spreads duplicate rows from different partitions across buckets. Unlike a
    random or sequential number, the salt is deterministic across task retries.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
