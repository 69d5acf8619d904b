"""Ordering without a single-partition sort: range blocks, global row indexes and top-N per key."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorlake.session import checkpoint, shuffle_partitions, stage_as_parquet
from sensorlake.skew.hot_keys import hot_key_threshold, row_salt, salt_count

BLOCK_COLUMN = "_block"

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_IDS_PER_PARTITION = 2**33


def _repartition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows, breaking ties by source partition so duplicates are spread out too."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order_by, "_origin")
        .drop("_origin")
        .withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split rows into similar-sized ranges, one per shuffle partition, with ids in ``BLOCK_COLUMN``.

    Spark resamples range bounds on every evaluation, so the result is checkpointed. Windows over
    ``BLOCK_COLUMN`` then get one block per task, whereas hashing would give some tasks several.
    """
    blocks_df = checkpoint(_repartition_by_range(df, order_by))
    return blocks_df.repartitionById(
        shuffle_partitions(df.sparkSession), F.col(BLOCK_COLUMN)
    )


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based global row index in ascending order, using a single shuffle.

    The sorted blocks are staged as Parquet, so computing their offsets reads two narrow columns.
    """
    sorted_df = _repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = stage_as_parquet(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id()), "sorted"
    )
    # One row per shuffle partition.
    block_stats_df = indexed_df.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("rows"), F.min(index_col).alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy(BLOCK_COLUMN)) - F.col("rows")
    offsets_df = block_stats_df.select(
        BLOCK_COLUMN, (rows_before - F.col("first")).alias("_shift")
    )
    return (
        indexed_df.join(F.broadcast(offsets_df), BLOCK_COLUMN)
        .withColumn(index_col, F.col(index_col) + F.col("_shift"))
        .drop(BLOCK_COLUMN, "_shift")
    )


def with_row_index_by_key(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str], index_col: str
) -> DataFrame:
    """Add a row index ordered by numeric ``keys``, then ``tiebreakers``, without staging wide rows.

    A pass over only the keys finds each block's lower bound and row count, so ``df`` must be
    deterministic. Falls back to ``with_row_index``, which stages the rows, only if duplicate keys
    make a block too large.
    """
    spark = df.sparkSession
    order_by = [*keys, *tiebreakers]
    num_partitions = shuffle_partitions(spark)
    keys_df = df.select(*keys)
    # One row per shuffle partition.
    blocks = sorted(
        keys_df.repartitionByRange(num_partitions, *keys)
        .groupBy(F.spark_partition_id())
        .agg(
            F.to_json(F.min(F.struct(*keys))).alias("start"), F.count("*").alias("rows")
        )
        .collect()
    )
    block_sizes = [block.rows for block in blocks] or [0]
    if max(block_sizes) > max(
        2 * sum(block_sizes) / num_partitions, hot_key_threshold(spark)
    ):
        return with_row_index(df, order_by, index_col)

    # Pass the list as one JSON string, so it reaches the JVM in a single call at any length.
    bounds_json = F.lit(f"[{','.join(block.start for block in blocks)}]")
    lower_bounds = F.from_json(bounds_json, ArrayType(keys_df.schema))
    offsets = F.from_json(
        F.lit(json.dumps([0, *accumulate(block_sizes)])), "array<bigint>"
    )
    index_in_block = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    return (
        _assign_block_by_key(df, F.struct(*keys), lower_bounds, len(block_sizes))
        .repartitionById(len(block_sizes), F.col(BLOCK_COLUMN))
        .sortWithinPartitions(*order_by)
        .withColumn(index_col, offsets[F.col(BLOCK_COLUMN)] + index_in_block)
        .drop(BLOCK_COLUMN)
    )


def _assign_block_by_key(
    df: DataFrame, key: Column, lower_bounds: Column, num_blocks: int
) -> DataFrame:
    """Binary search for the last block starting at or before ``key``; add it as ``BLOCK_COLUMN``."""
    df = df.withColumn(BLOCK_COLUMN, F.lit(0))
    for bit in reversed(range((num_blocks - 1).bit_length())):
        candidate = F.col(BLOCK_COLUMN) + 2**bit
        block_id = F.when(F.get(lower_bounds, candidate) <= key, candidate).otherwise(
            F.col(BLOCK_COLUMN)
        )
        df = df.withColumn(BLOCK_COLUMN, block_id)
    return df


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1. Each group must fit in one task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def top_n_per_key_salted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Run ``top_n_per_key`` on groups of any size in two stages: first per salt, then per key."""
    salted_df = df.withColumn("_salt", row_salt(df, salt_count(df.sparkSession)))
    candidates_df = top_n_per_key(
        salted_df, [*keys, "_salt"], order_by, limit, rank_col
    ).drop("_salt", rank_col)
    return top_n_per_key(candidates_df, keys, order_by, limit, rank_col)
