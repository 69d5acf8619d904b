"""Skew-aware window functions for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlake.functions.numeric import alias_columns
from sensorlake.skew.hot_keys import estimate_key_sizes
from sensorlake.skew.ordering import (
    BLOCK_COLUMN,
    top_n_per_key,
    top_n_per_key_salted,
    assign_range_blocks,
)
from sensorlake.skew.tasks import repartition_by_row_count

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, with hot groups processed separately from ordinary ones.

    Ordinary groups are shuffled once, with a partition count that scales with their row count.
    All later operations are standard window functions that reuse this partitioning.

    Hot groups are range-partitioned into blocks by sort order. Each operation runs within the
    blocks and is then adjusted using a summary with one row per block. Both paths produce the same
    result::

        SkewAwareGroups.of(df, ["trip"]).order_by("timestamp_ms").with_previous("speed_kmh").rows()
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    order: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Group ``df`` by ``keys``. It is scanned repeatedly, so checkpoint expensive inputs."""
        is_hot, ordinary_row_count = estimate_key_sizes(df, keys)
        if is_hot is None:
            return cls(
                tuple(keys), repartition_by_row_count(df, keys, ordinary_row_count)
            )
        ordinary_df = repartition_by_row_count(
            df.where(~is_hot), keys, ordinary_row_count
        )
        return cls(tuple(keys), ordinary_df, df.where(is_hot))

    def rows(self) -> DataFrame:
        """Union the ordinary and hot rows into a single DataFrame."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(BLOCK_COLUMN))

    def where(self, condition: Column) -> SkewAwareGroups:
        """Filter rows by ``condition``."""
        return self._apply(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> SkewAwareGroups:
        """Add columns computed from row-level expressions."""
        return self._apply(lambda df: df.withColumns(columns))

    def collapse(self, *by: str, **aggregates: Column) -> SkewAwareGroups:
        """Aggregate each group to one row per value of ``by``. The result is unordered."""
        agg_columns = alias_columns(**aggregates)
        aggregated = self._apply(
            lambda df: df.groupBy(*self.keys, *by).agg(*agg_columns)
        )
        return replace(aggregated, order=())

    def agg(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group."""
        return self.collapse(**aggregates).rows()

    def first(
        self, limit: int, order: Sequence[str | Column], rank_column: str
    ) -> SkewAwareGroups:
        """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
        return self._apply(
            lambda df: top_n_per_key(df, self.keys, order, limit, rank_column),
            lambda df: top_n_per_key_salted(df, self.keys, order, limit, rank_column),
        )

    def order_by(self, *order: str) -> SkewAwareGroups:
        """Set the sort order (ascending, nulls first) for subsequent window operations."""
        hot_df = (
            None
            if self.hot is None
            else assign_range_blocks(self.hot, self.keys + order)
        )
        return replace(self, hot=hot_df, order=order)

    def with_previous(self, *columns: str) -> SkewAwareGroups:
        """Add a ``prev`` struct with the previous row's ``columns``, null in a group's first row.

        Rows that tie in the sort order must have equal values in these columns.
        """
        value_struct = F.struct(*columns)

        def lag_across_blocks(df: DataFrame) -> DataFrame:
            last_value = F.max_by(value_struct, F.struct(*self.order)).alias("_last")
            block_ends = df.groupBy(*self.keys, BLOCK_COLUMN).agg(last_value)
            prev_block_ends = block_ends.withColumn(
                "_last", F.lag("_last").over(self._over_blocks())
            )
            lagged_df = df.withColumn(
                "prev", F.lag(value_struct).over(self._over_rows(BLOCK_COLUMN))
            )
            joined_df = _join_summary(
                lagged_df, prev_block_ends, (*self.keys, BLOCK_COLUMN)
            )
            return joined_df.withColumn("prev", F.coalesce("prev", "_last")).drop(
                "_last"
            )

        prev_value = F.lag(value_struct).over(self._over_rows())
        return self._apply(
            lambda df: df.withColumn("prev", prev_value), lag_across_blocks
        )

    def with_running_totals(self, **amounts: Column) -> SkewAwareGroups:
        """Add an inclusive cumulative sum of each non-negative amount, treating nulls as 0."""

        def build_running_sums(*partition_columns: str) -> dict[str, Column]:
            window = self._over_rows(*partition_columns).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return {name: _sum_over(amount, window) for name, amount in amounts.items()}

        def sum_across_blocks(df: DataFrame) -> DataFrame:
            local_sums = df.withColumns(build_running_sums(BLOCK_COLUMN))
            block_totals = local_sums.groupBy(*self.keys, BLOCK_COLUMN).agg(
                *(F.max(n).alias(n) for n in amounts)
            )
            preceding_blocks = self._over_blocks().rowsBetween(
                Window.unboundedPreceding, -1
            )
            offset_struct = F.struct(
                *(_sum_over(F.col(n), preceding_blocks).alias(n) for n in amounts)
            )
            offsets = block_totals.select(
                *self.keys, BLOCK_COLUMN, offset_struct.alias("_before")
            )
            totals = {name: F.col("_before")[name] + F.col(name) for name in amounts}
            return (
                _join_summary(local_sums, offsets, (*self.keys, BLOCK_COLUMN))
                .withColumns(totals)
                .drop("_before")
            )

        return self._apply(
            lambda df: df.withColumns(build_running_sums()), sum_across_blocks
        )

    def with_aggregates(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates to each row."""
        group_window = Window.partitionBy(*self.keys)

        def join_aggregates(df: DataFrame) -> DataFrame:
            return _join_summary(
                df, df.groupBy(*self.keys).agg(*alias_columns(**aggregates)), self.keys
            )

        window_columns = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        return self._apply(lambda df: df.withColumns(window_columns), join_aggregates)

    def _apply(
        self, transform: Transform, hot_transform: Transform | None = None
    ) -> SkewAwareGroups:
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def _over_rows(self, *partition_columns: str) -> WindowSpec:
        if not self.order:
            raise ValueError("call order_by before a step that depends on the order")
        return Window.partitionBy(*self.keys, *partition_columns).orderBy(*self.order)

    def _over_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def _sum_over(amount: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def _join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join hot rows to their summary using null-safe key equality.

    The broadcast size is bounded because the number of hot keys and the number of blocks are each
    capped at the shuffle partition count.
    """
    renames = {name: f"_summary_{name}" for name in join_keys}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in renames.items()
    ]
    joined_df = df.join(
        F.broadcast(summary_df.withColumnsRenamed(renames)), join_condition
    )
    return joined_df.drop(*renames.values())
