"""Skew-aware joins for data that may have hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
only by input size. That misses rows joined to their own aggregate, and joins with a large output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sensorlake.session import checkpoint_and_aggregate, shuffle_partitions
from sensorlake.skew.hot_keys import hot_key_predicate, row_salt, salt_count

BROADCAST_BYTES_SETTING = "spark.sensorlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_WORD_BYTES = 8
# Number of requests that share one shuffled copy of their response.
_REQUESTS_PER_SALT = 100


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one word plus the size of its contents."""
    zero = F.lit(0).cast("bigint")
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    else:
        return F.lit(_WORD_BYTES)
    return _WORD_BYTES + F.coalesce(content_bytes, zero)


def broadcast_if_small(numeric_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a numeric DataFrame of known row count, unless it is too large."""
    size_bytes = row_count * (len(numeric_df.columns) + 1) * _WORD_BYTES
    return (
        F.broadcast(numeric_df)
        if _can_broadcast(numeric_df.sparkSession, size_bytes)
        else numeric_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is inner or a left join type.

    The lookup table is checkpointed and its size estimated first. If it is small, it is broadcast
    and ``df`` is not shuffled. Otherwise this falls back to ``salted_join``.
    """
    row_bytes = _estimate_size_bytes(F.struct(*lookup_df.columns), lookup_df.schema)
    lookup_df, size_bytes = checkpoint_and_aggregate(lookup_df, F.sum(row_bytes))
    if _can_broadcast(df.sparkSession, size_bytes or 0):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df``, including null, across tasks.

    Only lookup rows with hot keys are replicated. Join key types must match on both sides.
    """
    is_hot = hot_key_predicate(df, keys)
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = salt_count(df.sparkSession)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, row_salt(df, num_salts)).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def fan_out_responses(
    requests_df: DataFrame, responses_df: DataFrame, key: str, rank_col: str
) -> DataFrame:
    """Join each request to its key's response rows whose ``rank_col`` is within its ``row_limit``.

    Requests are salted by ``request_id``, and keys with more requests get more salts. This spreads
    the output of a hot key across many tasks without replicating the responses of other keys.
    """
    spark = requests_df.sparkSession
    num_salts = F.least(
        F.ceil(F.count("*") / _REQUESTS_PER_SALT), F.lit(salt_count(spark))
    )
    hot_keys_df = (
        requests_df.groupBy(key)
        .agg(num_salts.alias("_salts"))
        .where(F.col("_salts") > 1)
    )
    salt = F.pmod(F.xxhash64("request_id"), F.coalesce("_salts", F.lit(1)))
    salted_df = (
        lookup_join(requests_df, hot_keys_df, [key], "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    max_limits_df = salted_df.groupBy(key, "_salt").agg(
        F.max("row_limit").alias("_longest")
    )
    return (
        responses_df.join(max_limits_df, key)
        .where(F.col(rank_col) <= F.col("_longest"))
        .repartition(shuffle_partitions(spark), key, "_salt")
        .join(salted_df, [key, "_salt"])
        .where(F.col(rank_col) <= F.col("row_limit"))
        .drop("_salt", "_longest")
    )
