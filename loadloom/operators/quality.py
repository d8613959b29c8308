"""Data quality checks for hourly records: null values, negative values and missing hours.

A meter is expected to report every UTC hour from its first timestamp (rounded down) to its last
(rounded up). An hour is present only if a record falls exactly on it, regardless of its value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.columns import alias_columns
from loadloom.functions.numbers import nan_to_null, percentage
from loadloom.functions.times import (
    HOUR,
    floor_time,
    ceil_slot,
    floor_slot,
    slot_start,
    utc_date,
    utc_hour,
)
from loadloom.plans.ordered import top_n_per_group, with_preceding_sum
from loadloom.plans.skew import explode_range
from loadloom.plans.workspace import materialize
from loadloom.schemas import FLEET_ID, HOURLY_LOAD, MINUTE_POWER, SeriesColumns

SEVERITIES = {"null_value": "high", "negative_value": "high", "missing_hour": "medium"}
COUNT_COLUMNS = (
    "total_records",
    "null_values",
    "negative_values",
    "expected_hours",
    "missing_hours",
)
# Aggregate functions that merge daily or per-batch statistics into per-meter statistics.
STATS_MERGE_FUNCTIONS = {
    "total_records": F.sum,
    "null_values": F.sum,
    "negative_values": F.sum,
    "filled_hours": F.sum,
    "first_time": F.min,
    "last_time": F.max,
}


def daily_quality_stats(
    records: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Compute quality stats per meter and date; ``hour_bits`` is a bitmask of the hours present."""
    key, time, value = series.names
    is_hour_aligned = F.col(time) == floor_time(time, HOUR)
    hour_bit = F.call_function("shiftleft", is_hour_aligned.cast("int"), utc_hour(time))
    return (
        series.points(records)
        .groupBy(key, utc_date(time).alias("reading_date"))
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(F.col(value).isNull()).alias("null_values"),
            F.count_if(F.col(value) < 0).alias("negative_values"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.bit_or(hour_bit).alias("hour_bits"),
        )
        .withColumn("filled_hours", F.bit_count("hour_bits").cast("long"))
    )


def counts_from_stats(meter_stats: DataFrame, key: str = HOURLY_LOAD.key) -> DataFrame:
    """Derive :data:`COUNT_COLUMNS` from each meter's merged statistics."""
    expected = ceil_slot("last_time", HOUR) - floor_slot("first_time", HOUR) + 1
    hour_counts = {
        "expected_hours": expected,
        "missing_hours": expected - F.col("filled_hours"),
    }
    return meter_stats.withColumns(hour_counts).select(key, *COUNT_COLUMNS)


def quality_summary(
    records: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Compute the count and percentage of each anomaly type, per meter and fleet-wide."""
    merge_aggs = {name: merge(name) for name, merge in STATS_MERGE_FUNCTIONS.items()}
    stats = (
        daily_quality_stats(records, series)
        .groupBy(series.key)
        .agg(*alias_columns(merge_aggs))
    )
    meters = materialize(counts_from_stats(stats, series.key))
    fleet = meters.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]
    )
    combined = meters.withColumn("report_scope", F.lit("meter")).unionByName(
        fleet.withColumns({"report_scope": F.lit("fleet"), series.key: F.lit(FLEET_ID)})
    )
    return combined.select(
        "report_scope",
        series.key,
        *COUNT_COLUMNS,
        percentage("null_values", "total_records").alias("null_percentage"),
        percentage("negative_values", "total_records").alias("negative_percentage"),
        percentage("missing_hours", "expected_hours").alias("missing_hours_percentage"),
    )


def null_values(records: DataFrame, series: SeriesColumns = HOURLY_LOAD) -> DataFrame:
    """Return records with null or NaN values, tagged as anomalies. Zero is a valid value."""
    cleaned = records.withColumn(series.value, nan_to_null(series.value))
    return _tag_anomalies(cleaned.filter(F.col(series.value).isNull()), "null_value")


def negative_values(
    records: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Return records with negative values, tagged as anomalies."""
    return _tag_anomalies(records.filter(F.col(series.value) < 0), "negative_value")


def missing_hours(records: DataFrame, series: SeriesColumns = HOURLY_LOAD) -> DataFrame:
    """Return an anomaly row for each expected hour that has no record.

    Each date with records defines an hour range extending to the meter's next date with records.
    Only ranges with gaps are exploded. The window operates on one row per meter and date.
    """
    date_window = Window.partitionBy(series.key).orderBy("reading_date")
    midnight = _date_to_epoch_hour(F.col("reading_date"))
    is_first_date = F.lag("reading_date").over(date_window).isNull()
    next_midnight = _date_to_epoch_hour(F.lead("reading_date").over(date_window))
    hour_ranges = daily_quality_stats(records, series).select(
        series.key,
        "reading_date",
        "hour_bits",
        F.when(is_first_date, floor_slot("first_time", HOUR))
        .otherwise(midnight)
        .alias("_first"),
        F.coalesce(next_midnight - 1, ceil_slot("last_time", HOUR)).alias("_last"),
    )
    incomplete = hour_ranges.filter(
        F.col("_last") - F.col("_first") >= F.bit_count("hour_bits")
    )
    hour_of_day = (F.col("_hour") - midnight).cast("int")
    is_present = F.when(
        hour_of_day < 24, F.getbit("hour_bits", hour_of_day) == 1
    ).otherwise(False)
    gaps = explode_range(incomplete, "_hour", "_first", "_last").filter(~is_present)
    missing = gaps.select(series.key, slot_start("_hour", HOUR).alias(series.time))
    return _tag_anomalies(missing, "missing_hour")


def checked_hours(
    readings: DataFrame, measures: Sequence[str], series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Resample ``measures`` to hourly means from each meter's first reading to its last.

    Hours without readings are included. ``anomaly_type`` is based on the mean of the first
    measure, and is ``none`` for valid hours.
    """
    key, time, _ = series.names
    means = readings.groupBy(key, floor_slot(time, HOUR).alias("_hour")).agg(
        F.count("*").alias("reading_count"),
        *[F.avg(nan_to_null(name)).alias(name) for name in measures],
    )
    ranges = means.groupBy(key).agg(
        F.min("_hour").alias("_first"), F.max("_hour").alias("_last")
    )
    hour_grid = explode_range(ranges, "_hour", "_first", "_last")
    # Round so that floating-point error does not flag a zero mean as negative.
    load = F.round(measures[0], 9)
    anomaly_type = (
        F.when(F.col("reading_count").isNull(), "missing_hour")
        .when(load.isNull(), "null_value")
        .when(load < 0, "negative_value")
        .otherwise("none")
    )
    return hour_grid.join(means, [key, "_hour"], "left").select(
        key,
        slot_start("_hour", HOUR).alias("hour_start"),
        F.zeroifnull("reading_count").alias("reading_count"),
        *measures,
        anomaly_type.alias("anomaly_type"),
    )


def anomalies(records: DataFrame, series: SeriesColumns = HOURLY_LOAD) -> DataFrame:
    """Return all anomalies with the input columns, ``anomaly_type`` and ``anomaly_severity``."""
    return (
        null_values(records, series)
        .unionByName(negative_values(records, series))
        .unionByName(missing_hours(records, series), allowMissingColumns=True)
    )


def anomaly_timeline(
    records: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Index the fleet's anomalies chronologically from 0 within each type and add type totals."""
    anomaly_rows = anomalies(series.points(records), series)
    counts = anomaly_rows.groupBy("anomaly_type", *series.names).count()
    offsets = with_preceding_sum(
        counts, ["anomaly_type"], _time_sort_keys(series), "count", "_before"
    )
    totals = offsets.groupBy("anomaly_type").agg(F.sum("count").alias("type_total"))
    last = F.col("_before") + F.col("count") - 1
    return explode_range(
        _with_type_totals(offsets, totals), "_position", "_before", last
    ).select(
        "anomaly_type",
        F.col("_position").alias("timeline_position"),
        *series.names,
        "type_total",
    )


def anomaly_samples(
    records: DataFrame, limit: int = 5, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Return the fleet's earliest ``limit`` anomalies of each type and the number omitted."""
    df = materialize(anomalies(series.points(records), series))
    samples = top_n_per_group(
        df, ["anomaly_type"], _time_sort_keys(series), limit, "sample_rank"
    )
    totals = df.groupBy("anomaly_type").agg(F.count("*").alias("type_total"))
    omitted_count = F.greatest(F.col("type_total") - limit, F.lit(0))
    return _with_type_totals(samples, totals).select(
        "anomaly_type", "sample_rank", *series.names, omitted_count.alias("more_count")
    )


def _tag_anomalies(df: DataFrame, anomaly_type: str) -> DataFrame:
    return df.withColumns(
        {
            "anomaly_type": F.lit(anomaly_type),
            "anomaly_severity": F.lit(SEVERITIES[anomaly_type]),
        }
    )


def _date_to_epoch_hour(day: Column) -> Column:
    return F.unix_date(day).cast("long") * 24


def _time_sort_keys(series: SeriesColumns) -> list[str]:
    return [series.time, series.key, series.value]


def _with_type_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    # Safe to broadcast: totals has at most three rows, one per anomaly type.
    return df.join(F.broadcast(totals), "anomaly_type")
