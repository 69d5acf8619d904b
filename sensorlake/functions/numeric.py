"""Numeric helpers for rounding, binning, ratios and clamping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EXACT_DOUBLE = float(2**53)

_BIGINT_UPPER_BOUND = float(2**63)
_DENOISE_PRECISION = 10


def round_half_up(value: Column, digits: int) -> Column:
    """Round half up, independent of summation order.

    Depending on the partitioning, floating-point error can put a mean just below an exact rounding
    midpoint. Rounding off that error first makes the last digit deterministic.
    """
    return F.round(F.round(value, _DENOISE_PRECISION), digits)


def bin_index(value: Column, bin_width: int) -> Column:
    """Return ``floor(value / bin_width)``, or null on bigint overflow."""
    return F.when(
        F.abs(value / bin_width) < _BIGINT_UPPER_BOUND, F.floor(value / bin_width)
    )


def bin_lower_bound(value: Column, bin_width: int) -> Column:
    """Round the value down to a multiple of ``bin_width``; return null on bigint overflow."""
    return F.try_multiply(bin_index(value, bin_width), F.lit(bin_width))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet the condition; null counts as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
