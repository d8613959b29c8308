"""Per-meter and fleet-wide load reports and power factor metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.columns import alias_columns
from loadloom.functions.numbers import nan_to_null, time_of_peak
from loadloom.functions.times import (
    MINUTE,
    floor_div,
    is_weekend,
    to_micros,
    utc_date,
    utc_hour,
)
from loadloom.operators.outliers import with_change_flags, with_rolling_flags
from loadloom.schemas import MINUTE_POWER, SeriesColumns

REACTIVE_POWER = "reactive_power_var"
TOP_PEAK_HOUR_COUNT = 3
LOAD_METRICS = (
    "peak_power",
    "avg_power",
    "base_load",
    "peak_to_avg",
    "weekday_avg",
    "weekend_avg",
    "weekend_ratio",
)


def power_factors(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute the mean apparent power and mean signed power factor per meter."""
    return readings.groupBy(series.key).agg(
        F.count(_power_factor(series.value)).alias("factor_count"),
        F.avg(_apparent_power(series.value)).alias("avg_apparent_power"),
        F.avg(_power_factor(series.value)).alias("avg_power_factor"),
    )


def meter_load_report(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Report data coverage, load metrics, most frequent peak hours and outlier counts per meter."""
    required_cols = [*series.names, "is_mild", "is_extreme", "power_change"]
    rolling = with_rolling_flags(readings, series=series).select(*required_cols)
    flagged = with_change_flags(rolling, key=series.key)
    outlier_aggs = {
        "mild_count": F.count_if("is_mild"),
        "extreme_count": F.count_if("is_extreme"),
        "rapid_count": F.count_if("is_rapid_change"),
    }
    span_micros = F.unix_micros("last_time") - F.unix_micros("first_time")
    expected_count = floor_div(span_micros, to_micros(MINUTE)) + 1
    return _aggregate_load_metrics(flagged, [series.key], series, outlier_aggs).select(
        series.key,
        "first_time",
        "last_time",
        "total_readings",
        (100 * (1 - F.col("total_readings") / expected_count)).alias(
            "missing_percentage"
        ),
        *LOAD_METRICS,
        "peak_hours",
        *outlier_aggs,
    )


def fleet_load_report(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Report fleet load from pooled (not summed) readings. Outliers are detected per meter."""
    flagged = with_rolling_flags(readings, series=series, keep=[REACTIVE_POWER])
    on_weekend = is_weekend(utc_date(series.time))
    additive_aggs = {
        "factor_sum": F.sum(_power_factor(series.value)),
        "factor_count": F.count(_power_factor(series.value)),
        "weekday_anomalies": F.count_if(F.col("is_sigma_outlier") & ~on_weekend),
        "weekend_anomalies": F.count_if(F.col("is_sigma_outlier") & on_weekend),
    }
    return _aggregate_load_metrics(flagged, [], series, additive_aggs).select(
        F.zeroifnull("total_readings").alias("total_readings"),
        *LOAD_METRICS,
        F.try_divide("factor_sum", "factor_count").alias("avg_power_factor"),
        "peak_hours",
        F.zeroifnull("weekday_anomalies").alias("weekday_anomalies"),
        F.zeroifnull("weekend_anomalies").alias("weekend_anomalies"),
    )


def _apparent_power(active_col: str) -> Column:
    active = nan_to_null(active_col)
    reactive = nan_to_null(REACTIVE_POWER)
    return F.sqrt(active * active + reactive * reactive)


def _power_factor(active_col: str) -> Column:
    return F.try_divide(active_col, _apparent_power(active_col))


def _aggregate_load_metrics(
    points: DataFrame,
    keys: Sequence[str],
    series: SeriesColumns,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate load metrics by date, then by daily peak hour, then by ``keys`` alone.

    ``aggs`` must be additive, as they are summed across stages. The second stage leaves at most
    25 rows per key, so the most frequent peak hours can be selected without a join.
    """
    _, time, value = series.names
    on_weekend = is_weekend(utc_date(time))
    avg_inputs = {
        "avg_power": F.col(value),
        "weekday_avg": F.when(~on_weekend, F.col(value)),
        "weekend_avg": F.when(on_weekend, F.col(value)),
    }
    aggs = {
        "total_readings": F.count("*"),
        **{f"{name}_sum": F.sum(power) for name, power in avg_inputs.items()},
        **{f"{name}_count": F.count(power) for name, power in avg_inputs.items()},
        **aggs,
    }
    daily = points.groupBy(*keys, utc_date(time)).agg(
        *alias_columns(aggs),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.max(value).alias("peak_power"),
        F.min(value).alias("base_load_sum"),
        (F.count(value) > 0).cast("long").alias("base_load_count"),
        utc_hour(time_of_peak(value, time)).alias("peak_hour"),
    )
    merge_aggs = [
        *[
            F.sum(name).alias(name)
            for name in [*aggs, "base_load_sum", "base_load_count"]
        ],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("peak_power").alias("peak_power"),
    ]
    by_hour = daily.groupBy(*keys, "peak_hour").agg(
        *merge_aggs, (-F.count("*")).alias("rarity")
    )
    entry = F.when(F.col("peak_hour").isNotNull(), F.struct("rarity", "peak_hour"))
    top_hours = F.slice(F.array_sort(F.collect_list(entry)), 1, TOP_PEAK_HOUR_COUNT)[
        "peak_hour"
    ]
    means = {
        name: F.try_divide(f"{name}_sum", f"{name}_count")
        for name in [*avg_inputs, "base_load"]
    }
    return (
        by_hour.groupBy(*keys)
        .agg(
            *merge_aggs,
            F.array_join(top_hours.cast("array<string>"), ",").alias("peak_hours"),
        )
        .withColumns(means)
        .withColumn("peak_to_avg", F.try_divide("peak_power", "avg_power"))
        .withColumn("weekend_ratio", F.try_divide("weekend_avg", "weekday_avg"))
    )
