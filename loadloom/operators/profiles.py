"""Daily load profiles and peak-time statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import time_of_peak
from loadloom.functions.times import MINUTE, day_type, slot_of_day, utc_date, utc_hour
from loadloom.plans.ordered import top_n_per_group
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, MINUTE_POWER, SeriesColumns

ALL_WEEKDAYS = -1
# Round hourly means before comparing so floating-point summation order cannot affect the result.
COMPARISON_DECIMALS = 6


def hour_of_day_profile(
    readings: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Compute the count, mean and maximum of non-null loads per meter and UTC hour of day."""
    return (
        series.points(readings)
        .groupBy(series.key, utc_hour(series.time).alias("hour_of_day"))
        .agg(
            F.count(series.value).alias("load_count"),
            F.avg(series.value).alias("avg_import"),
            F.max(series.value).alias("max_import"),
        )
    )


def historical_peak_hour(
    readings: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Return each meter's hour of day with the highest mean load, using the earliest on ties."""
    profile = hour_of_day_profile(readings, series).filter(F.col("load_count") > 0)
    order_by = [F.round("avg_import", COMPARISON_DECIMALS).desc(), "hour_of_day"]
    return top_n_per_group(profile, [series.key], order_by, 1, "_rank").select(
        series.key, F.col("hour_of_day").alias("peak_hour"), "avg_import"
    )


def minute_of_day_profile(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute mean power per meter and minute of day, by day of week and across all days."""
    weekdays = F.array(F.weekday(utc_date(series.time)), F.lit(ALL_WEEKDAYS))
    return (
        series.points(readings)
        .withColumn("minute_of_day", slot_of_day(series.time, MINUTE))
        .withColumn("weekday_index", F.explode(weekdays))
        .groupBy(series.key, "weekday_index", "minute_of_day")
        .agg(
            F.count(series.value).alias("power_count"),
            F.avg(series.value).alias("mean_power"),
        )
    )


def daytype_profile(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute mean power per meter, day type (weekday or weekend) and hour of day."""
    return (
        series.points(readings)
        .groupBy(
            series.key,
            day_type(utc_date(series.time)).alias("day_type"),
            utc_hour(series.time).alias("hour_of_day"),
        )
        .agg(
            F.count(series.value).alias("power_count"),
            F.avg(series.value).alias("mean_power"),
        )
    )


def daily_peaks(readings: DataFrame, series: SeriesColumns = MINUTE_POWER) -> DataFrame:
    """Compute peak power, earliest peak time and minimum power per meter and UTC date."""
    key, time, value = series.names
    return (
        series.points(readings)
        .filter(F.col(value).isNotNull())
        .groupBy(key, utc_date(time).alias("reading_date"))
        .agg(
            F.max(value).alias("peak_power"),
            time_of_peak(value, time).alias("peak_time"),
            utc_hour(time_of_peak(value, time)).alias("peak_hour"),
            F.min(value).alias("base_load"),
        )
        .withColumn("weekday_index", F.weekday("reading_date"))
        .withColumn("day_type", day_type("reading_date"))
    )


def peak_hour_distribution(peaks: DataFrame, key: str = MINUTE_POWER.key) -> DataFrame:
    """Count :func:`daily_peaks` per meter, peak hour and day type."""
    return peaks.groupBy(key, "peak_hour", "day_type").agg(
        F.count("*").alias("day_count")
    )


def top_peak_hours(
    peaks: DataFrame, limit: int = 3, key: str = MINUTE_POWER.key
) -> DataFrame:
    """Return each meter's ``limit`` most frequent peak hours from :func:`daily_peaks`."""
    counts = peaks.groupBy(key, "peak_hour").agg(F.count("*").alias("day_count"))
    ranked = top_n_per_group(
        counts, [key], [F.desc("day_count"), "peak_hour"], limit, "hour_rank"
    )
    return ranked.select(key, "hour_rank", "peak_hour", "day_count")


class FleetPatterns(NamedTuple):
    """Fleet-wide load patterns computed from pooled (not summed) meter readings."""

    hours: DataFrame
    daily_peaks: DataFrame
    peak_hour_distribution: DataFrame
    daytype_profile: DataFrame

    def by_date_and_hour(self) -> DataFrame:
        """Join ``hours`` with the daily peaks, day-type profile and peak-hour distribution."""
        join_keys = ["hour_of_day", "day_type"]
        return (
            self.hours.join(self.daily_peaks, ["reading_date", "day_type"])
            .join(self.daytype_profile, join_keys)
            .join(self.peak_hour_distribution, join_keys, "left")
            .select(
                *self.hours.columns,
                *["peak_power", "peak_time", "base_load", "daytype_mean"],
                F.zeroifnull("peak_days").alias("peak_days"),
            )
        )


def fleet_patterns(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> FleetPatterns:
    """Aggregate readings by date and hour in one pass and derive fleet patterns from the result."""
    _, time, value = series.names
    hourly_stats = (
        series.points(readings)
        .filter(F.col(value).isNotNull())
        .groupBy(
            utc_date(time).alias("reading_date"), utc_hour(time).alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("power_count"),
            F.sum(value).alias("power_sum"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            time_of_peak(value, time).alias("highest_at"),
        )
    )
    hourly_stats = materialize(
        hourly_stats.withColumn("day_type", day_type("reading_date"))
    )
    mean = (F.col("power_sum") / F.col("power_count")).alias("mean_power")
    daily_stats = hourly_stats.groupBy("reading_date", "day_type").agg(
        F.max("highest").alias("peak_power"),
        time_of_peak("highest", "highest_at").alias("peak_time"),
        F.min("lowest").alias("base_load"),
    )
    by_peak_hour = daily_stats.groupBy(
        utc_hour("peak_time").alias("hour_of_day"), "day_type"
    )
    return FleetPatterns(
        hours=hourly_stats.select(
            "reading_date", "hour_of_day", "day_type", "power_count", mean
        ),
        daily_peaks=daily_stats,
        peak_hour_distribution=by_peak_hour.agg(F.count("*").alias("peak_days")),
        daytype_profile=hourly_stats.groupBy("hour_of_day", "day_type").agg(
            (F.sum("power_sum") / F.sum("power_count")).alias("daytype_mean")
        ),
    )
