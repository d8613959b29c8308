"""Data coverage metrics per store, meter and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.times import day_type, utc_date
from loadloom.plans.skew import lookup_join
from loadloom.schemas import MINUTE_POWER, SeriesColumns

# 80% and about 96% of a day's 1440 minutes.
COMPLETE_DAY_ROWS = 1152
REPRESENTATIVE_DAY_ROWS = 1380


def meter_inventory(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Return the row count and time range for each meter in a store."""
    return readings.groupBy(series.key).agg(
        F.count("*").alias("total_rows"),
        F.min(series.time).alias("first_time"),
        F.max(series.time).alias("last_time"),
    )


def store_overview(inventory: DataFrame) -> DataFrame:
    """Aggregate :func:`meter_inventory` output into a single summary row."""
    return inventory.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count("*").alias("meter_count"),
    )


def rows_per_day(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Count rows per meter and UTC date, regardless of their values."""
    return (
        series.points(readings)
        .groupBy(series.key, utc_date(series.time).alias("reading_date"))
        .agg(F.count("*").alias("reading_count"))
    )


def day_coverage(
    daily_counts: DataFrame,
    min_rows: int = COMPLETE_DAY_ROWS,
    key: str = MINUTE_POWER.key,
) -> DataFrame:
    """Count observed, complete and incomplete days per meter from :func:`rows_per_day` output."""
    is_complete = F.col("reading_count") >= min_rows
    return daily_counts.groupBy(key).agg(
        F.count("*").alias("original_days"),
        F.count_if(is_complete).alias("complete_days"),
        F.count_if(~is_complete).alias("missing_days"),
    )


def filter_complete_days(
    readings: DataFrame,
    min_rows: int = COMPLETE_DAY_ROWS,
    series: SeriesColumns = MINUTE_POWER,
) -> DataFrame:
    """Keep readings from days on which the meter has at least ``min_rows`` rows."""
    join_keys = [series.key, "reading_date"]
    complete_days = rows_per_day(readings, series).filter(
        F.col("reading_count") >= min_rows
    )
    with_date = readings.withColumn("reading_date", utc_date(series.time))
    return lookup_join(
        with_date, complete_days.select(*join_keys), join_keys, "left_semi"
    )


def representative_days(
    daily_counts: DataFrame,
    min_rows: int = REPRESENTATIVE_DAY_ROWS,
    key: str = MINUTE_POWER.key,
) -> DataFrame:
    """Select each meter's first near-complete weekday and weekend day from :func:`rows_per_day`."""
    return (
        daily_counts.filter(F.col("reading_count") >= min_rows)
        .groupBy(key, day_type("reading_date").alias("day_type"))
        .agg(
            F.min("reading_date").alias("reading_date"),
            F.min_by("reading_count", "reading_date").alias("reading_count"),
        )
    )
