"""Queries on electrical load: levels, distributions, typical daily profiles and daily peaks."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.jobs import reports
from loadloom.operators import coverage, distribution, profiles
from loadloom.operators.load_reports import power_factors
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.sources.tables import read_table


def meter_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each meter's coverage, peak, average and base load, peak hours and outlier totals."""
    output_path = new_checkpoint_path(spark, "meter-report")
    return reports.meter_load_report(
        spark, _read_minute_readings(spark, folder), output_path
    )


def fleet_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report load levels, peak hours, anomalies and power factor pooled across all meters."""
    return reports.fleet_load_report(spark, _read_minute_readings(spark, folder))


def fleet_load_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide load by date and hour, with daily peaks and a profile per day type."""
    output_path = new_checkpoint_path(spark, "fleet-patterns")
    return reports.fleet_load_patterns(
        spark, _read_minute_readings(spark, folder), output_path
    )


def meter_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each meter's power: count, mean, stddev, quartiles, min, max and time range."""
    return distribution.meter_statistics(_read_minute_readings(spark, folder))


def load_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Build each meter's full load duration curve with its 5% and 50% marks."""
    return distribution.load_duration_curve(_read_minute_readings(spark, folder))


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each meter's power quartiles and upper percentiles in a single pass."""
    return distribution.estimated_quantiles(_read_minute_readings(spark, folder))


def approx_fleet_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a 101-point load duration curve from the pooled readings of all meters."""
    return distribution.estimated_fleet_duration_curve(
        _read_minute_readings(spark, folder)
    )


def power_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's mean apparent power and mean power factor."""
    return power_factors(_read_minute_readings(spark, folder))


def daily_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak load, peak time and base load for each meter and day."""
    return profiles.daily_peaks(_read_minute_readings(spark, folder))


def peak_hour_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count each meter's daily peaks by hour of day, for weekdays and weekends."""
    return profiles.peak_hour_distribution(daily_peaks(spark, folder))


def top_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each meter's three most frequent daily peak hours."""
    return profiles.top_peak_hours(daily_peaks(spark, folder))


def representative_days(spark: SparkSession, folder: str) -> DataFrame:
    """Select each meter's first nearly complete weekday and weekend day as sample days."""
    return coverage.representative_days(
        coverage.rows_per_day(_read_minute_readings(spark, folder))
    )


def minute_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's mean load by minute of day, overall and per day of the week."""
    return profiles.minute_of_day_profile(_read_minute_readings(spark, folder))


def daytype_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each meter's mean hourly power on weekdays and weekends."""
    return profiles.daytype_profile(_read_minute_readings(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's mean and maximum hourly load by hour of day."""
    return profiles.hour_of_day_profile(read_table(spark, folder, "hourly_readings"))


def _read_minute_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_readings")
