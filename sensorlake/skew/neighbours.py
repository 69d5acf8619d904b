"""Self-joins that compare rows within a bucket, where some buckets are heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import shuffle_partitions
from sensorlake.skew.hot_keys import salt_count
from sensorlake.skew.joins import lookup_join

# Buckets with more rows than this are considered dense and are split into blocks.
DENSE_BUCKET_ROWS = 500
# Evaluating a candidate pair costs far less than shuffling a row, so blocks can be large.
BLOCK_ROWS = 5_000


def _find_dense_buckets(df: DataFrame, bucket_col: str, owner: str) -> DataFrame:
    """Return each dense bucket's largest owner and the block counts for it and for the rest."""

    def block_count(row_count: Column) -> Column:
        return F.least(
            F.floor(row_count / BLOCK_ROWS) + 1, F.lit(salt_count(df.sparkSession))
        )

    owner_row_count = F.when(F.col(owner).isNotNull(), F.col("count")).otherwise(0)
    return (
        df.groupBy(bucket_col, owner)
        .count()
        .groupBy(bucket_col)
        .agg(
            F.sum("count").alias("_rows"),
            F.max_by(owner, owner_row_count).alias("_largest"),
            block_count(F.max(owner_row_count)).alias("_its_blocks"),
            block_count(F.sum("count") - F.max(owner_row_count)).alias("_other_blocks"),
        )
        .where(F.col("_rows") > DENSE_BUCKET_ROWS)
    )


def _explode_to_blocks(df: DataFrame, bucket_col: str, owner: str) -> DataFrame:
    """Assign each ``row`` a ``block`` and replicate it for every block it must join (``visit``).

    Blocks of a dense bucket's largest owner have negative ids and are not joined to each other.
    """
    is_largest_owner = F.col(owner) == F.col("_largest")
    row_hash = F.xxhash64(*df.columns)
    largest_owner_block = -1 - F.pmod(row_hash, "_its_blocks")
    other_block = F.pmod(row_hash, "_other_blocks")
    first_target_block = F.when(is_largest_owner, 0).otherwise(-F.col("_its_blocks"))
    return (
        lookup_join(
            df, _find_dense_buckets(df, bucket_col, owner), [bucket_col], "left"
        )
        .fillna({"_its_blocks": 0, "_other_blocks": 1})
        .select(
            bucket_col,
            F.when(is_largest_owner, largest_owner_block)
            .otherwise(other_block)
            .alias("block"),
            F.explode(F.sequence(first_target_block, F.col("_other_blocks") - 1)).alias(
                "visit"
            ),
            F.struct(*df.columns).alias("row"),
        )
    )


def self_join_across_owners(
    df: DataFrame, bucket_col: str, owner: str, seeking: str
) -> DataFrame:
    """Join each row flagged ``seeking`` (struct ``a``) to other owners' rows in its bucket (``b``).

    Filter the result immediately, so that Spark pushes the predicate into the join and emits only
    matching pairs. Dense buckets are spread across many tasks, and the work for a bucket's largest
    owner is limited to its pairs with other owners. ``df`` is scanned three times.
    """
    blocks_df = _explode_to_blocks(df, bucket_col, owner)
    join_keys = [bucket_col, "block_a", "block_b"]
    probe_df = blocks_df.where(F.col("row")[seeking]).toDF(*join_keys, "a")
    return (
        probe_df.repartition(shuffle_partitions(df.sparkSession), *join_keys)
        .join(blocks_df.toDF(bucket_col, "block_b", "block_a", "b"), join_keys)
        .where(~F.col("a")[owner].eqNullSafe(F.col("b")[owner]))
        .select("a", "b")
    )
