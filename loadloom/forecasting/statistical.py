"""Statistical baseline forecasts, used when no trained model is available.

Each forecast takes hourly readings and the meters' intervals with their thresholds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.forecasting.rules import FORECAST_COLUMNS, INTERVAL_COLUMNS
from loadloom.functions.numbers import positive_part, stable_mean, time_of_peak
from loadloom.functions.times import utc_date, utc_hour
from loadloom.operators.intervals import assign_intervals
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD

_INTERVAL_KEY = [*INTERVAL_COLUMNS, "base_threshold"]


def get_latest_times(history: DataFrame) -> DataFrame:
    """Return each meter's latest start time as ``as_of``, the forecast origin."""
    return history.groupBy("meter_id").agg(F.max("start_time").alias("as_of"))


def fallback_forecast(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return :func:`whole_day_fallback` filtered by :func:`filter_remaining_intervals`."""
    return filter_remaining_intervals(whole_day_fallback(history, intervals))


def filter_remaining_intervals(forecasts: DataFrame) -> DataFrame:
    """Keep the intervals that end in the hour of ``as_of`` or later."""
    return forecasts.filter(F.col("end_hour") >= utc_hour("as_of"))


def whole_day_fallback(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Predict each interval's mean load at its historical peak hour, with low reliability.

    Loads are pre-aggregated by hour of day before the interval join, and only readings equal to
    an interval's maximum are sorted to find the peak time.
    """
    mean = F.col("total_predicted_peak")
    load = F.col("energy_import")
    loads = HOURLY_LOAD.points(history).filter(load.isNotNull())
    hourly_stats = loads.groupBy(
        "meter_id", utc_hour("start_time").alias("hour_of_day")
    ).agg(
        F.min("start_time").alias("start_time"),
        *[
            agg_func(load).alias(agg_func.__name__)
            for agg_func in (F.min, F.max, F.sum, F.count)
        ],
    )
    is_constant = F.min("min") == F.max("max")
    average = F.when(is_constant, F.min("min")).otherwise(F.sum("sum") / F.sum("count"))
    stats = materialize(
        assign_intervals(materialize(hourly_stats), intervals)
        .groupBy(*_INTERVAL_KEY)
        .agg(average.alias("total_predicted_peak"), F.max("max").alias("energy_import"))
    )
    keys = ["meter_id", "energy_import"]
    peak_times = (
        assign_intervals(
            lookup_join(loads, stats.select(*keys), keys, "left_semi"), intervals
        )
        .groupBy(*INTERVAL_COLUMNS)
        .agg(time_of_peak(load, "start_time").alias("record_time"))
    )
    return (
        stats.join(peak_times, list(INTERVAL_COLUMNS))
        .join(get_latest_times(history), "meter_id")
        .withColumn("predicted_amount", positive_part(mean - F.col("base_threshold")))
        .withColumn("predicted_hour", utc_hour("record_time").cast("double"))
        .select(*FORECAST_COLUMNS, F.lit("low").alias("reliability"))
    )


def typical_peak_forecast(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Predict each interval's peak from the mean load and mean hour of its past daily peaks."""
    return (
        _assign_loads_to_intervals(history, intervals)
        .groupBy(*_INTERVAL_KEY, utc_date("start_time"))
        .agg(
            F.max("energy_import").alias("load"),
            utc_hour(time_of_peak("energy_import", "start_time")).alias("hour"),
        )
        .groupBy(*_INTERVAL_KEY)
        .agg(
            (stable_mean("load") - F.col("base_threshold")).alias("predicted_amount"),
            F.avg("hour").alias("predicted_hour"),
        )
        .join(get_latest_times(history), "meter_id")
    )


def _assign_loads_to_intervals(history: DataFrame, intervals: DataFrame) -> DataFrame:
    loads = HOURLY_LOAD.points(history).filter(F.col("energy_import").isNotNull())
    return assign_intervals(loads, intervals)
