"""Time-of-day intervals and base/peak load thresholds per meter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import positive_part
from loadloom.functions.times import utc_hour
from loadloom.operators.profiles import COMPARISON_DECIMALS, hour_of_day_profile
from loadloom.plans.quantiles import exact_median
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, SeriesColumns

# Exclusive end hour of the last interval.
DAY_END_HOUR = 23


def valley_intervals(
    readings: DataFrame,
    series: SeriesColumns = HOURLY_LOAD,
    day_end: int = DAY_END_HOUR,
) -> DataFrame:
    """Split each meter's day into intervals at the strict local minima of its hourly mean load.

    ``start_hour`` is inclusive and ``end_hour`` is exclusive, so hour 23 is excluded by default;
    pass ``day_end=24`` to include it. Each meter has at most 12 intervals.
    """
    entry = F.struct("hour_of_day", F.round("avg_import", COMPARISON_DECIMALS))
    curves = (
        hour_of_day_profile(readings, series)
        .groupBy(series.key)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("mean_at"))
    )
    bounds = interval_bounds(lambda hour: F.col("mean_at")[hour], day_end)
    return curves.select(
        series.key, F.posexplode(bounds).alias("interval_index", "bounds")
    ).select(
        series.key,
        "interval_index",
        F.format_string("Interval %d", F.col("interval_index") + 1).alias(
            "interval_label"
        ),
        "bounds.*",
    )


def interval_bounds(
    mean_at: Callable[[Column], Column], day_end: int = DAY_END_HOUR
) -> Column:
    """Build an array of (``start_hour``, ``end_hour``) structs from an hourly mean load lookup."""

    def is_local_minimum(hour: Column) -> Column:
        return (mean_at(hour) < mean_at(hour - 1)) & (mean_at(hour) < mean_at(hour + 1))

    def to_interval(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start_hour"), end.alias("end_hour"))

    minima = F.filter(F.sequence(F.lit(1), F.lit(22)), is_local_minimum)
    return F.zip_with(
        F.array_prepend(minima, 0), F.array_append(minima, day_end), to_interval
    )


def base_thresholds(
    readings: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Return each meter's exact median load as ``base_threshold``."""
    points = series.points(readings)
    return exact_median(points, [series.key], series.value, "base_threshold")


def intervals_with_thresholds(
    readings: DataFrame,
    series: SeriesColumns = HOURLY_LOAD,
    day_end: int = DAY_END_HOUR,
) -> DataFrame:
    """Join :func:`valley_intervals` with each meter's ``base_threshold`` and materialize."""
    intervals = valley_intervals(readings, series, day_end).drop("interval_label")
    return materialize(
        intervals.join(base_thresholds(readings, series), series.key, "left")
    )


def base_peak_split(
    readings: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Flag readings above their meter's median load and add the excess as ``peak_amount``."""
    joined = lookup_join(
        series.points(readings), base_thresholds(readings, series), [series.key]
    )
    excess = peak_amount(series)
    return joined.withColumns({"is_peak": excess > 0, "peak_amount": excess})


def peak_amount(series: SeriesColumns = HOURLY_LOAD) -> Column:
    """Return the load in excess of ``base_threshold``, or 0 if there is none or it is null."""
    return positive_part(F.col(series.value) - F.col("base_threshold"))


def assign_intervals(
    readings: DataFrame, intervals: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Join each reading to the interval containing its UTC hour, dropping unmatched readings."""
    hour = F.col("_hour")
    in_interval = (F.col("start_hour") <= hour) & (hour < F.col("end_hour"))
    with_hour = readings.withColumn("_hour", utc_hour(series.time))
    return lookup_join(with_hour, intervals, [series.key], "inner", in_interval).drop(
        "_hour"
    )
