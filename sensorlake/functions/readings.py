"""Sensor reading expressions that treat null, NaN and infinities as missing values.

Spark orders NaN above every number, so a plain ``speed > 80`` would count it as speeding. These
predicates exclude it using simple column comparisons, which are pushed down to the Parquet scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import READING_COLUMNS


def all_present(*names: str) -> Column:
    """Return whether none of the named sample columns is missing; never null."""
    reading_cols = [name for name in names if name in READING_COLUMNS]
    checks = [f"`{name}` IS NOT NULL" for name in names]
    checks += [
        f"`{name}` > double('-inf') AND `{name}` < double('inf')"
        for name in reading_cols
    ]
    return F.expr(" AND ".join(checks))


def finite(name: str) -> Column:
    """Return the reading, or null if it is NaN or infinite."""
    # Thirty of these must fit into one generated method within the JVM's compilation size limit.
    return F.expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def _compare_reading(name: str, op: str, threshold: float) -> Column:
    comparison = f"`{name}` {op} double('{float(threshold)}')"
    return F.expr(f"`{name}` IS NOT NULL AND {comparison} AND `{name}` < double('inf')")


def is_above(name: str, threshold: float) -> Column:
    """Return whether the reading is present and strictly above ``threshold``; never null."""
    return _compare_reading(name, ">", threshold)


def is_at_least(name: str, threshold: float) -> Column:
    """Return whether the reading is present and at least ``threshold``; never null."""
    return _compare_reading(name, ">=", threshold)


def null_if_negative(name: str) -> Column:
    """Return the reading, or null if it is missing or a negative error code."""
    return F.when(is_at_least(name, 0), F.col(name))


def null_if_out_of_range(name: str, low: float, high: float) -> Column:
    """Return the reading, or null outside its physical range so outliers can't distort a model."""
    return F.when(F.col(name).between(low, high), F.col(name))


def nullify_non_finite_readings(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every reading column present in the DataFrame."""
    reading_cols = [name for name in samples.columns if name in READING_COLUMNS]
    return samples.withColumns({name: finite(name) for name in reading_cols})
