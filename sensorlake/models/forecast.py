"""Forecast each vehicle's fuel consumption for the next week from its daily history.

Vehicles drive only on some days and go in and out of service. As is usual for intermittent demand,
the forecast is the probability of driving on a day times the vehicle's mean litres per day driven.
The probability is modelled from recent activity and the vehicle's day-of-week driving rate. It is
fitted across the fleet by predicting each historical week from the preceding weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.clock import DAYS_PER_WEEK, day_no
from sensorlake.functions.engine import estimated_fuel_l
from sensorlake.functions.numeric import clamp
from sensorlake.functions.readings import all_present
from sensorlake.models.linear import fit_least_squares
from sensorlake.session import checkpoint, checkpoint_and_aggregate


def _aggregate_daily_fuel(
    samples: DataFrame, as_of_day: int | None
) -> tuple[DataFrame, int]:
    """Return estimated litres per vehicle and day driven, and the history's cutoff day."""
    daily_fuel, last_day = checkpoint_and_aggregate(
        samples.withColumn("day_no", day_no())
        .where(all_present("veh_id", "day_no"))
        .groupBy("veh_id", "day_no")
        .agg(F.coalesce(estimated_fuel_l(), F.lit(0.0)).alias("fuel_l")),
        F.max("day_no"),
    )
    return daily_fuel, (last_day or 0) if as_of_day is None else as_of_day


def _age_days(last_day: int) -> Column:
    """Return the days before ``last_day``, as a double so corrupt day numbers cannot overflow."""
    return float(last_day) - F.col("day_no")


def _decay_weight(age: Column, half_life_days: int) -> Column:
    return 0.5 ** (age / half_life_days)


def _build_forecast_features(daily_fuel: DataFrame, last_day: int) -> DataFrame:
    """Build point-in-time features and the ``drove`` label.

    Returns one row per vehicle, cutoff (``weeks_back``) and forecast horizon (``days_ahead``).
    """
    age = F.col("age")
    observed_age = F.when(age >= 0, age)
    history_days = F.max(observed_age) + 1

    def build_horizon_struct(days_ahead: int) -> Column:
        same_weekday_count = F.floor((history_days - 1 + days_ahead) / DAYS_PER_WEEK)
        weekday_rate = F.try_divide(
            F.count_if((observed_age + days_ahead) % DAYS_PER_WEEK == 0),
            same_weekday_count,
        )
        return F.struct(
            F.lit(days_ahead).alias("days_ahead"),
            F.coalesce(weekday_rate, F.count(observed_age) / history_days).alias(
                "habit"
            ),
            F.count_if(age == -days_ahead).alias("drove"),
        )

    # The forecast week plus every week with fleet activity; the calendar bounds the array's size.
    weeks_back = F.greatest(F.floor(_age_days(last_day) / DAYS_PER_WEEK) + 1, F.lit(0))
    week_offsets = daily_fuel.agg(
        F.array_union(F.collect_set(weeks_back), F.lit([0]))
    ).scalar()
    return (
        daily_fuel.withColumn("weeks", week_offsets)
        .withColumn("weeks_back", F.explode("weeks"))
        .withColumn(
            "age", _age_days(last_day) - float(DAYS_PER_WEEK) * F.col("weeks_back")
        )
        .where(age >= -DAYS_PER_WEEK)
        .groupBy("veh_id", "weeks_back")
        .agg(
            F.avg(F.when(age >= 0, F.col("fuel_l"))).alias("litres_per_day"),
            F.sum(_decay_weight(observed_age, 3)).alias("last_days"),
            F.sum(_decay_weight(observed_age, 14)).alias("last_weeks"),
            _decay_weight(F.min(observed_age), 7).alias("freshness"),
            F.array(*map(build_horizon_struct, range(1, DAYS_PER_WEEK + 1))).alias(
                "days"
            ),
        )
        .where(F.col("litres_per_day").isNotNull())
        .select("*", F.inline("days"))
        .drop("days")
    )


def _forecast_next_week(daily_fuel: DataFrame, last_day: int) -> DataFrame:
    features_df = checkpoint(_build_forecast_features(daily_fuel, last_day))
    # Fit only the residual from the day-of-week rate, so a short history falls back to that rate.
    predicted_residual = fit_least_squares(
        features_df.where(F.col("weeks_back") > 0),
        F.col("drove") - F.col("habit"),
        [F.col(name) for name in ("habit", "last_days", "last_weeks", "freshness")],
    )
    probability = clamp(F.col("habit") + predicted_residual, 0.0, 1.0)
    vehicle_window = Window.partitionBy("veh_id")
    # Allocate the binomial mode across the days in proportion to their driving probabilities.
    mode_days = F.least(
        F.floor((DAYS_PER_WEEK + 1) * F.avg(probability).over(vehicle_window)),
        F.lit(DAYS_PER_WEEK),
    )
    mode_scale = F.coalesce(
        F.try_divide(mode_days, F.sum(probability).over(vehicle_window)), F.lit(0.0)
    )
    return features_df.where(F.col("weeks_back") == 0).select(
        "veh_id",
        (last_day + F.col("days_ahead").cast("bigint")).alias("day_no"),
        "days_ahead",
        probability.alias("driving_chance"),
        (probability * F.col("litres_per_day")).alias("forecast_l"),
        (probability * F.col("litres_per_day") * mode_scale).alias("likely_l"),
    )


def forecast_fuel_demand(samples: DataFrame, as_of_day: int | None = None) -> DataFrame:
    """Forecast each vehicle's litres for each of the seven days after ``as_of_day``.

    ``as_of_day`` defaults to the last day of the history; set it if a logger's clock may run ahead.
    ``forecast_l`` is the expected consumption and sums to the fleet's demand. ``likely_l`` assumes
    the most likely number of driving days: more accurate per vehicle, but biased low in aggregate.
    """
    daily_fuel, last_day = _aggregate_daily_fuel(samples, as_of_day)
    return _forecast_next_week(daily_fuel, last_day)


def backtest_fuel_forecast(
    samples: DataFrame, as_of_day: int | None = None
) -> DataFrame:
    """Hold out the last week and return each vehicle's forecast, actual and prior-week litres."""
    daily_fuel, last_day = _aggregate_daily_fuel(samples, as_of_day)
    weeks_ago = F.floor(_age_days(last_day) / DAYS_PER_WEEK)
    actuals = daily_fuel.groupBy("veh_id").agg(
        F.sum(F.when(weeks_ago == 0, F.col("fuel_l")).otherwise(0.0)).alias("actual_l"),
        F.sum(F.when(weeks_ago == 1, F.col("fuel_l")).otherwise(0.0)).alias(
            "week_before_l"
        ),
    )
    return (
        _forecast_next_week(daily_fuel, last_day - DAYS_PER_WEEK)
        .groupBy("veh_id")
        .agg(
            F.sum("forecast_l").alias("forecast_l"), F.sum("likely_l").alias("likely_l")
        )
        .join(actuals, "veh_id")
    )
