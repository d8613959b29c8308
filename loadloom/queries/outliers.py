"""Outlier detection on minute readings, with summaries by meter and time."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import outliers
from loadloom.schemas import MINUTE_POWER
from loadloom.sources.tables import read_table


def rolling_sigma_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings over 3 standard deviations above their meter's 30-reading rolling mean."""
    flagged = _load_flagged_readings(spark, folder).filter("is_sigma_outlier")
    return flagged.select(*MINUTE_POWER.names, "rolling_mean", "upper_bound")


def tiered_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return mild and extreme spikes relative to each meter's five preceding readings."""
    flagged = _load_flagged_readings(spark, folder).filter("is_mild")
    return flagged.select(
        *MINUTE_POWER.names, "mild_bound", "extreme_bound", "is_extreme"
    )


def rapid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings whose signed or absolute change exceeds the meter's 99th percentile."""
    flagged = _with_change_flags(spark, folder)
    return flagged.filter("is_rapid_increase OR is_rapid_change").select(
        *MINUTE_POWER.names,
        "power_change",
        "increase_threshold",
        "change_threshold",
        "is_rapid_increase",
        "is_rapid_change",
    )


def approx_change_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each meter's rapid-change threshold and count the changes above it."""
    return outliers.estimated_change_thresholds(_load_flagged_readings(spark, folder))


def daily_top_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings above their meter's daily 95th percentile."""
    return outliers.above_daily_percentile(read_table(spark, folder, "minute_readings"))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier counts and shares per meter: overall, by hour, by day type and by both."""
    flagged = _with_change_flags(
        spark, folder, "is_sigma_outlier", "is_mild", "is_extreme"
    )
    return outliers.outlier_counts(flagged)


def top_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most anomalous days per meter and the top five across the fleet."""
    return outliers.top_outlier_days(_load_flagged_readings(spark, folder))


def _load_flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.with_rolling_flags(read_table(spark, folder, "minute_readings"))


def _with_change_flags(spark: SparkSession, folder: str, *flag_cols: str) -> DataFrame:
    readings = _load_flagged_readings(spark, folder).select(
        *MINUTE_POWER.names, "power_change", *flag_cols
    )
    return outliers.with_change_flags(readings)
