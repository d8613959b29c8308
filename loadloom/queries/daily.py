"""Queries for daily load profiles, their decompositions and day-ahead forecasts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting.daily import (
    DAY_AHEAD,
    MULTISCALE,
    STUDIES,
    DailyStudy,
    fit_and_predict,
)
from loadloom.forecasting.evaluation import compute_holdout_errors, persistence_backtest
from loadloom.functions.times import QUARTER_HOUR
from loadloom.jobs.studies import run_study
from loadloom.operators import daily_shapes, modes
from loadloom.operators.resampling import slot_means
from loadloom.plans.threads import map_concurrently
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.sources.tables import read_table


def daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a profile of 24 hourly means for each meter and complete day."""
    return daily_shapes.as_hour_columns(_load_daily_profiles(spark, folder))


def normalized_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each daily profile by its maximum, so that days and meters can be compared."""
    return daily_shapes.as_hour_columns(
        daily_shapes.normalize(_load_daily_profiles(spark, folder))
    )


def profile_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Average each meter's normalized profiles and flag the peaks and valleys of the result."""
    normalized = daily_shapes.normalize(_load_daily_profiles(spark, folder))
    return daily_shapes.with_extrema(daily_shapes.mean_profile(normalized))


def decompose_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Split each normalized profile into base and peak load, and find the hour of maximum excess."""
    return daily_shapes.decompose(
        daily_shapes.normalize(_load_daily_profiles(spark, folder))
    )


def morphological_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each complete day's 15-minute load into three modes and a residual."""
    readings = read_table(spark, folder, "minute_readings")
    return modes.morphological_modes(
        slot_means(readings, QUARTER_HOUR, ["active_power_w"])
    )


def day_ahead_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily features: peak load, peak hour, lagged peak loads and mean temperature."""
    return DAY_AHEAD.describe(_load_slots_with_weather(spark, folder, DAY_AHEAD))


def multiscale_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each complete day's mode branches, peak time and temperature, with lags."""
    return MULTISCALE.describe(_load_slots_with_weather(spark, folder, MULTISCALE))


def day_ahead_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train models for daily peak load and peak hour, and evaluate them on held-out days."""
    return run_study(
        DAY_AHEAD,
        _load_slots_with_weather(spark, folder, DAY_AHEAD),
        new_checkpoint_path(spark, "day-ahead"),
    )


def multiscale_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train models for the daily fastest-mode peak and peak time, and evaluate on held-out days."""
    output_path = new_checkpoint_path(spark, "multiscale")
    return run_study(
        MULTISCALE, _load_slots_with_weather(spark, folder, MULTISCALE), output_path
    )


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Report both studies' holdout errors for peak magnitude and timing against a mean baseline."""

    def evaluate(study_name: str) -> DataFrame:
        study = STUDIES[study_name]
        daily_features = study.describe(_load_slots_with_weather(spark, folder, study))
        return compute_holdout_errors(study, fit_and_predict(study, daily_features))

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, evaluate, list(STUDIES)).values()
    )


def chronological_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a previous-day persistence forecast on each meter's latest days as a baseline."""
    return persistence_backtest(decompose_daily_load(spark, folder))


def _load_daily_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return daily_shapes.daily_profiles(read_table(spark, folder, "minute_readings"))


def _load_slots_with_weather(
    spark: SparkSession, folder: str, study: DailyStudy
) -> DataFrame:
    return study.slots_with_weather(
        read_table(spark, folder, "minute_readings"),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
    )
