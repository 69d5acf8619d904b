"""Optional report filters, applied first so that they are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.readings import all_present


def filter_samples(
    samples: DataFrame,
    *,
    veh_id: int | None = None,
    trip: int | None = None,
    day_min: float | None = None,
    day_max: float | None = None,
) -> DataFrame:
    """Apply the given filters. Day bounds are inclusive and exact: ``day_max=5`` excludes 5.3."""
    for name, value in (("veh_id", veh_id), ("trip", trip)):
        if value is not None:
            samples = samples.where(F.col(name) == value)
    if day_min is None and day_max is None:
        return samples
    lower_bound = float("-inf" if day_min is None else day_min)
    upper_bound = float("inf" if day_max is None else day_max)
    return samples.where(
        all_present("day_num") & F.col("day_num").between(lower_bound, upper_bound)
    )
