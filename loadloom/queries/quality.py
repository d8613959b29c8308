"""Data quality queries for the completeness, cadence and validity of stored readings."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.jobs import reports
from loadloom.operators import cadence, coverage, quality, segments
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.schemas import HOURLY_LOAD
from loadloom.sources.tables import read_table


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null values, negative values and missing hours per meter and for the fleet."""
    readings = read_table(spark, folder, "minute_readings")
    return reports.quality_report(
        spark, readings, new_checkpoint_path(spark, "quality")
    )


def hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """List every null value, negative value and missing hour, tagged with type and severity."""
    return quality.anomalies(_read_hourly_loads(spark, folder))


def anomaly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fleet-wide running count of anomalies per type, in time order."""
    return quality.anomaly_timeline(_read_hourly_loads(spark, folder))


def anomaly_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five anomalies of each type and a count of the remainder."""
    return quality.anomaly_samples(_read_hourly_loads(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size, time range and meter count of the minute and hourly tables."""
    return reports.dataset_overview(
        spark,
        read_table(spark, folder, "minute_readings"),
        read_table(spark, folder, "hourly_readings"),
        new_checkpoint_path(spark, "overview"),
    )


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed, complete (at least 80% of minute readings) and incomplete days per meter."""
    daily_counts = coverage.rows_per_day(read_table(spark, folder, "minute_readings"))
    return coverage.day_coverage(daily_counts)


def cadence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of the minutes between consecutive records for each meter."""
    return cadence.cadence_histogram(_read_hourly_loads(spark, folder))


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each meter's continuous segments, gap count and largest gap."""
    return segments.with_gap_totals(
        segments.find_segments(_read_hourly_loads(spark, folder))
    )


def continuous_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Filter hourly readings to continuous segments long enough for training."""
    loads = HOURLY_LOAD.points(_read_hourly_loads(spark, folder))
    usable_segments = segments.usable_segments(segments.find_segments(loads))
    return segments.filter_readings_by_segments(loads, usable_segments)


def largest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each meter's hourly history to its longest continuous segment."""
    loads = HOURLY_LOAD.points(_read_hourly_loads(spark, folder))
    largest_segments = segments.largest_segments(segments.find_segments(loads))
    return segments.filter_readings_by_segments(loads, largest_segments).drop(
        "segment_rows"
    )


def best_covered_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meter with the most usable hourly history."""
    usable_segments = segments.usable_segments(
        segments.find_segments(_read_hourly_loads(spark, folder))
    )
    return segments.best_covered_meter(usable_segments)


def _read_hourly_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_readings").select(*HOURLY_LOAD.names)
