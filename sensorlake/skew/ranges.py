"""Range joins between many values and many ranges, implemented as equi-joins.

A ``BoundaryIndex`` ranks the boundaries of all ranges, so a value becomes a small integer and a
range an integer interval. Each interval is decomposed into a few aligned, power-of-two-sized
(dyadic) blocks, and each integer lies in one block of each size. The two share exactly one block
if the integer is in the interval, and none otherwise.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.skew.joins import lookup_join
from sensorlake.skew.ordering import with_row_index

_BUCKETS_PER_DOUBLING = 64
_MAX_BUCKET = 16 * _BUCKETS_PER_DOUBLING
_BLOCK_SIZES = 64


def _monotonic_bucket(value: Column) -> Column:
    """Map a value to a narrow log-scale bucket whose id never decreases as the value increases."""
    magnitude = F.least(
        _BUCKETS_PER_DOUBLING * F.log2(1 + F.abs(value)), F.lit(_MAX_BUCKET)
    )
    return (F.signum(value) * magnitude).cast("int")


def next_down(value: Column) -> Column:
    """Return the next smaller double, so ``>=`` can be expressed as ``>`` (Rump et al., 2009)."""
    return value - (F.abs(value) * math.nextafter(2**-53, 1) + math.ulp(0))


@dataclass(frozen=True)
class BoundaryIndex:
    """Distinct boundaries (``mark``), including -inf, with their 1-based ranks (``rung``)."""

    rungs: DataFrame
    top: int

    @classmethod
    def of(cls, boundaries_df: DataFrame) -> Self:
        """Build the index from a DataFrame with one numeric column, ignoring nulls."""
        non_null_df = boundaries_df.select(
            boundaries_df[0].cast("double").alias("mark")
        ).dropna()
        sentinel_df = boundaries_df.sparkSession.range(1).select(F.lit(-math.inf))
        indexed_df = with_row_index(
            non_null_df.union(sentinel_df).distinct(), ["mark"], "rung"
        )
        return cls(indexed_df.withColumn("rung", F.col("rung") + 1), indexed_df.count())

    def rank(self, df: DataFrame, boundary: Column, output_col: str) -> DataFrame:
        """Add the rank of a boundary, or null if the boundary is null."""
        ranks_df = self.rungs.select(
            F.col("mark").alias("_mark"), F.col("rung").alias(output_col)
        )
        keyed_df = df.withColumn("_mark", boundary.cast("double"))
        return lookup_join(keyed_df, ranks_df, ["_mark"], "left").drop("_mark")

    def climb(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the rank of the highest boundary strictly below a finite value, or 0 for null."""
        upper_bounds_df = self.rungs.select(
            (F.col("rung") - 1).alias("rung"), F.col("mark").alias("_to")
        )
        intervals_df = self.rungs.join(upper_bounds_df, "rung", "left").fillna(
            {"_to": math.inf}
        )
        buckets = F.explode(
            F.sequence(
                _monotonic_bucket(F.col("mark")), _monotonic_bucket(F.col("_to"))
            )
        ).alias("_band")
        bucketed_df = intervals_df.select(
            F.col("rung").alias(output_col),
            F.col("mark").alias("_from"),
            "_to",
            buckets,
        )
        in_interval = (F.col(value_col) > F.col("_from")) & (
            F.col(value_col) <= F.col("_to")
        )
        value_bucket = F.when(
            F.col(value_col).isNotNull(), _monotonic_bucket(F.col(value_col))
        )
        return (
            lookup_join(
                df.withColumn("_band", value_bucket), bucketed_df, ["_band"], "left"
            )
            .where(F.col(value_col).isNull() | in_interval)
            .fillna({output_col: 0})
            .drop("_band", "_from", "_to")
        )

    def blocks_around(self, rank_col: str) -> Column:
        """Return the ids of the blocks that contain a rank, one per block size."""
        levels = range((self.top + 1).bit_length())
        return F.array(
            *(F.shiftright(rank_col, level) * _BLOCK_SIZES + level for level in levels)
        )

    def blocks_between(self, first: Column, last: Column) -> Column:
        """Return the fewest blocks that exactly cover ranks ``first`` to ``last``, inclusive."""
        blocks = []
        for level in range((self.top + 1).bit_length()):
            start, stop = F.shiftright(first + (2**level - 1), level), F.shiftright(
                last + 1, level
            )
            blocks += [
                F.when((start < stop) & (edge % 2 == 1), block * _BLOCK_SIZES + level)
                for edge, block in ((start, start), (stop, stop - 1))
            ]
        return F.array_compact(F.array(*blocks))
