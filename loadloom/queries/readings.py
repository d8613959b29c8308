"""Queries that filter and resample readings and enrich them with weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import replace_nans_with_null
from loadloom.functions.times import DAY, HOUR, QUARTER_HOUR
from loadloom.jobs import preparation
from loadloom.operators import coverage, live, resampling, selection
from loadloom.operators.weather import with_latest_temperature
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.queries.parameters import NOW, SAMPLE_DAY, SAMPLE_STATION
from loadloom.schemas import HOURLY_LOAD, MEASURES, MINUTE_POWER
from loadloom.sources.tables import read_table


def slice_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one day of minute readings for the meters at one weather station."""
    meters = read_table(spark, folder, "meters").filter(
        F.col("station_id") == SAMPLE_STATION
    )
    readings = read_table(
        spark, folder, "minute_readings", dates=(SAMPLE_DAY, SAMPLE_DAY)
    )
    return selection.slice_readings(readings, meters=meters, day=SAMPLE_DAY)


def trailing_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter's hourly records from the last 24 hours."""
    records = read_table(
        spark, folder, "hourly_readings", dates=(NOW.date() - DAY, NOW.date())
    )
    return selection.filter_trailing_period(records, NOW).select(
        "meter_id", "start_time", "end_time", "energy_import", "energy_export"
    )


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter's latest 24 hourly records, regardless of age, as forecast input."""
    return selection.latest_readings(read_table(spark, folder, "hourly_readings"))


def complete_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Filter minute power readings to days with enough coverage for daily analysis."""
    readings = read_table(spark, folder, "minute_readings").select(*MINUTE_POWER.names)
    return replace_nans_with_null(coverage.filter_complete_days(readings))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate minute readings to hourly means of all ten measures."""
    hourly_means = resampling.slot_means(
        read_table(spark, folder, "minute_readings"), HOUR, MEASURES
    )
    return hourly_means.withColumnRenamed("slot_start", "hour_start")


def auto_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample mixed-frequency readings to hourly power, averaging only sub-hourly meters."""
    return resampling.to_hourly(read_table(spark, folder, "minute_readings"))


def resample_quarter_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each meter's power to a regular 15-minute grid, keeping empty slots."""
    resampled = resampling.resample(
        read_table(spark, folder, "minute_readings"), QUARTER_HOUR
    )
    return resampled.withColumnRenamed("active_power_w", "mean_power")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add calendar columns to minute readings for grouping in load analyses."""
    readings = read_table(spark, folder, "minute_readings").select(
        "meter_id", "timestamp_utc"
    )
    return resampling.with_calendar_features(readings)


def monitor_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Convert hourly history and live polls to the monitor schema: time, power, phase currents."""
    return live.build_monitor_samples(
        read_table(spark, folder, "hourly_readings"),
        read_table(spark, folder, "live_polls"),
    )


def minute_temperature_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Join minute readings to their station's latest hourly mean temperature, and export them."""
    merged = preparation.merge_minute_temperature(
        spark,
        read_table(spark, folder, "minute_readings"),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
        new_checkpoint_path(spark, "minute-temperature"),
        compressed=True,
    )
    return merged.select(*MINUTE_POWER.names, "weather_hour", "air_temperature")


def hourly_temperature_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Join hourly records to the temperature observed on their hour, and export them."""
    merged = preparation.merge_hourly_temperature(
        spark,
        read_table(spark, folder, "hourly_readings"),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
        new_checkpoint_path(spark, "hourly-temperature"),
    )
    energy_cols = ["energy_import", "energy_export"]
    return merged.select(
        "meter_id",
        "start_time",
        "hour_start",
        *energy_cols,
        "observation_id",
        "air_temperature"
    )


def asof_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each hourly load to the latest temperature observed at or before it."""
    return with_latest_temperature(
        read_table(spark, folder, "hourly_readings").select(*HOURLY_LOAD.names),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
    )
