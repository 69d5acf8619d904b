"""Exact quantiles without Spark's ``percentile``, which holds a group's values in one task.

A *distribution* has one row per group and distinct non-null value. ``occurrences`` is the value's
frequency, ``at_or_below`` its cumulative frequency, and ``value_count`` the total for the group.
``quantile`` and ``median`` are aggregates over such rows::

    distribution(samples, ["veh_id"], "speed_kmh").agg(p85=quantile("speed_kmh", 85))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join

# Buckets are 1% wide, so about 140,000 of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 100


def cumulative_distribution(
    value_counts: SkewAwareGroups, value_col: str
) -> SkewAwareGroups:
    """Build distributions from groups with one row per value and its ``occurrences`` count."""
    return (
        value_counts.order_by(value_col)
        .with_running_totals(at_or_below=F.col("occurrences"))
        .with_aggregates(value_count=F.sum("occurrences"))
    )


def distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> SkewAwareGroups:
    """Compute the distribution of ``value_col`` per key, pre-aggregating before the shuffle."""
    grouped = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
    return cumulative_distribution(
        SkewAwareGroups.of(
            checkpoint(grouped.agg(F.count("*").alias("occurrences"))), keys
        ),
        value_col,
    )


def distribution_near_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> SkewAwareGroups:
    """Compute the part of each non-null key's distribution that contains the given percentile.

    Intended for a few large, high-cardinality groups. A histogram locates the bucket containing
    the percentile, and only that bucket's values are shuffled and sorted.
    """
    magnitude = F.floor(_BUCKETS_PER_LOG_UNIT * F.log1p(F.abs(value_col)))
    bucketed_df = df.where(F.col(value_col).isNotNull()).withColumn(
        "bucket", F.sign(value_col) * magnitude
    )
    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(key_window.orderBy("bucket"))
    scaled_rank = F.col("value_count") * percent
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .count()
        .withColumn("below", cumulative_count - F.col("count"))
        .withColumn("value_count", F.sum("count").over(key_window))
        .where(
            scaled_rank.between(
                100 * F.col("below"), 100 * (F.col("below") + F.col("count"))
            )
        )
    )
    grouped = lookup_join(bucketed_df, target_buckets_df, [*keys, "bucket"]).groupBy(
        *keys, value_col, "value_count"
    )
    counts_df = checkpoint(
        grouped.agg(F.count("*").alias("occurrences"), F.min("below").alias("below"))
    )
    return (
        SkewAwareGroups.of(counts_df, keys)
        .order_by(value_col)
        .with_running_totals(so_far=F.col("occurrences"))
        .with_aggregates(skipped=F.min("below"))
        .with_columns(at_or_below=F.col("skipped") + F.col("so_far"))
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a distribution to the smallest value with at least ``percent``% at or below it."""
    reaches_percentile = F.col("at_or_below") * 100 >= F.col("value_count") * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a distribution to its middle value, or the mean of the two middle values."""
    exceeds_half = F.col("at_or_below") * 2 > F.col("value_count")
    return (quantile(value_col, 50) + F.min(F.when(exceeds_half, F.col(value_col)))) / 2
