"""Resample readings to a coarser or regular time grid and add calendar features."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import nan_to_null, stable_mean
from loadloom.functions.times import (
    HOUR,
    MINUTE,
    WEEKDAY_NAMES,
    floor_time,
    is_weekend,
    shift_time,
    floor_slot,
    slot_of_day,
    slot_start,
    utc_date,
    utc_hour,
)
from loadloom.plans.ordered import top_n_per_group
from loadloom.plans.skew import explode_range, lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import MINUTE_POWER, SeriesColumns, require_columns


def slot_means(
    readings: DataFrame,
    step: timedelta,
    measures: Sequence[str],
    series: SeriesColumns = MINUTE_POWER,
) -> DataFrame:
    """Compute ``reading_count`` and the mean of each measure per meter and non-empty time slot."""
    require_columns(readings, [series.key, series.time, *measures])
    return (
        readings.filter(F.col(series.time).isNotNull())
        .groupBy(series.key, floor_time(series.time, step).alias("slot_start"))
        .agg(
            F.count("*").alias("reading_count"),
            *[stable_mean(nan_to_null(name)).alias(name) for name in measures],
        )
    )


def resample(
    readings: DataFrame, step: timedelta, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute :func:`slot_means` on a dense grid; empty slots get count 0 and a null mean."""
    slots = materialize(slot_means(readings, step, [series.value], series))
    slot_bounds = slots.groupBy(series.key).agg(
        floor_slot(F.min("slot_start"), step).alias("first"),
        floor_slot(F.max("slot_start"), step).alias("last"),
    )
    grid = explode_range(slot_bounds, "slot", "first", "last").select(
        series.key, slot_start("slot", step).alias("slot_start")
    )
    return grid.join(slots, [series.key, "slot_start"], "left").fillna(
        0, ["reading_count"]
    )


def to_hourly(readings: DataFrame, series: SeriesColumns = MINUTE_POWER) -> DataFrame:
    """Downsample sub-hourly meters to hourly means, leaving other meters unchanged.

    A meter is considered sub-hourly if its two earliest rows are less than an hour apart.
    """
    key, time, value = series.names
    points = series.points(readings)
    hourly_stats = materialize(
        points.groupBy(key, floor_time(time, HOUR).alias("_hour")).agg(
            F.count("*").alias("_rows"),
            F.min(time).alias("_first"),
            F.avg(value).alias(value),
        )
    )
    shares_first_hour = F.min_by("_rows", "_hour") > 1
    within_one_hour = (F.count("*") == 2) & (
        F.max("_first") < shift_time(F.min("_first"), HOUR)
    )
    subhourly_meters = materialize(
        top_n_per_group(hourly_stats, [key], ["_hour"], 2, "_rank")
        .groupBy(key)
        .agg((shares_first_hour | within_one_hour).alias("_is_frequent"))
        .filter("_is_frequent")
        .select(key)
    )
    hourly_means = hourly_stats.select(key, F.col("_hour").alias(time), value)
    downsampled = lookup_join(hourly_means, subhourly_meters, [key], "left_semi")
    return downsampled.unionByName(
        lookup_join(points, subhourly_meters, [key], "left_anti")
    )


def with_calendar_features(
    readings: DataFrame, time: str = MINUTE_POWER.time
) -> DataFrame:
    """Add the UTC calendar columns that load analyses group by; all are null if ``time`` is."""
    day = utc_date(time)
    minutes = slot_of_day(time, MINUTE)

    def zero_pad(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    hour_minute = F.concat(zero_pad(utc_hour(time)), F.lit(":"), zero_pad(minutes % 60))
    return readings.withColumns(
        {
            "reading_date": day,
            "month_of_year": F.month(day),
            "day_of_month": F.dayofmonth(day),
            "hour_of_day": utc_hour(time),
            "minute_of_hour": minutes % 60,
            "weekday_index": F.weekday(day),
            "weekday_name": F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(day)),
            "hour_minute": hour_minute,
            "minutes_since_midnight": minutes,
            "is_weekend": is_weekend(day),
        }
    )
