"""Queries for each stage of forecasting the day's upcoming peaks from hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting import features, rules, statistical
from loadloom.forecasting.peak_model import TARGETS, ForecastSettings
from loadloom.forecasting.peaks import PeakForecaster
from loadloom.jobs import forecasts
from loadloom.operators import intervals, profiles
from loadloom.operators.weather import with_latest_temperature
from loadloom.plans.workspace import new_checkpoint_path, materialize
from loadloom.queries.parameters import COHORTS, HOLDOUT_START
from loadloom.queries.readings import asof_temperature
from loadloom.schemas import HOURLY_LOAD
from loadloom.sources.history import get_latest_records
from loadloom.sources.payloads import hourly_records
from loadloom.sources.tables import read_table

_ROW_KEYS = ("meter_id", "start_time", "interval_index")
_LAGS = features.build_row_lags()


def valley_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Split each meter's day into intervals at the local minima of its mean hourly load."""
    return intervals.valley_intervals(_read_hourly_readings(spark, folder))


def assign_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each hourly load to its meter's matching time-of-day interval."""
    loads = HOURLY_LOAD.points(_read_hourly_readings(spark, folder))
    return intervals.assign_intervals(loads, valley_intervals(spark, folder))


def base_peak_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each hourly load into base and peak components at its meter's median."""
    return intervals.base_peak_split(_read_hourly_readings(spark, folder))


def interval_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table: interval, load and temperature lags, and peak targets."""
    interval_bounds = intervals.intervals_with_thresholds(
        _read_hourly_readings(spark, folder)
    )
    features_df = features.interval_features(
        asof_temperature(spark, folder), interval_bounds, _LAGS
    )
    return features_df.select(*_ROW_KEYS, "energy_import", *_LAGS, *TARGETS)


def time_based_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Add load lags of exactly one, two, three and seven days to each hourly reading."""
    return features.compute_time_based_lags(_read_hourly_readings(spark, folder))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the seven lag features within each meter and interval."""
    features_df = interval_features(spark, folder)
    scaled = features.with_scaled(
        features_df, ["meter_id", "interval_index"], list(_LAGS)
    )
    return scaled.select(*_ROW_KEYS, *[f"{name}_scaled" for name in _LAGS])


def train_interval_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the peak size and timing models, and return their in-sample predictions."""
    output_path = new_checkpoint_path(spark, "peak-model")
    return forecasts.train_peak_models(
        spark, asof_temperature(spark, folder), output_path
    ).select(
        *_ROW_KEYS,
        *TARGETS,
        F.col("predicted_amount").alias("fitted_amount"),
        F.col("predicted_hour").alias("fitted_hour"),
    )


def peak_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each meter's upcoming peak sizes and hours, warning at least 30 minutes ahead."""
    return PeakForecaster().fit(asof_temperature(spark, folder)).predict()


def cohort_peak_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast peaks by meter cohort, checkpointing the models after each cohort is fitted."""
    forecaster = PeakForecaster(ForecastSettings(cohorts=COHORTS))
    return forecaster.fit(
        asof_temperature(spark, folder), new_checkpoint_path(spark, "fits")
    ).predict()


def saved_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a model, then predict from newly fetched records and the stored history."""
    output_path = new_checkpoint_path(spark, "saved-model")
    history = asof_temperature(spark, folder)
    forecasts.train_peak_models(spark, history, output_path)
    current = with_latest_temperature(
        materialize(
            get_latest_records(
                hourly_records(read_table(spark, folder, "api_responses"))
            )
        ),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
    )
    model_path = f"{output_path}/model"
    return forecasts.predict_peaks(
        spark, model_path, history, output_path, current=current, show_lags=True
    )


def peak_warning_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecaster over the last week, comparing each forecast with the actual peak."""
    history = asof_temperature(spark, folder)
    output_path = new_checkpoint_path(spark, "warning-backtest")
    return forecasts.backtest_warnings(
        spark, history, output_path, held_out_from=HOLDOUT_START
    )


def pooled_peak_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every meter with intervals, a threshold and models fitted on all meters together."""
    forecaster = PeakForecaster(ForecastSettings(pooled=True))
    return forecaster.fit(asof_temperature(spark, folder)).predict()


def robust_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast from continuous segments with small models, falling back to historical statistics."""
    output_path = new_checkpoint_path(spark, "robust-forecast")
    return forecasts.robust_forecast(
        spark, asof_temperature(spark, folder), output_path
    )


def collect_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline: merge fetched records and weather into history, fit and predict."""
    return forecasts.collect_to_forecast(
        spark,
        read_table(spark, folder, "api_responses"),
        _read_hourly_readings(spark, folder),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
        new_checkpoint_path(spark, "collect-to-forecast"),
    )


def fallback_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each meter's remaining intervals from historical statistics, without a model."""
    history = _read_hourly_readings(spark, folder)
    return statistical.fallback_forecast(
        history, intervals.intervals_with_thresholds(history)
    )


def historical_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last-resort forecast: each meter's hour of day with the highest mean load."""
    return profiles.historical_peak_hour(_read_hourly_readings(spark, folder))


def peak_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the 30-minute warning rule to a forecast based on historical daily peaks."""
    history = _read_hourly_readings(spark, folder)
    interval_bounds = intervals.intervals_with_thresholds(history)
    return rules.filter_peak_warnings(
        statistical.typical_peak_forecast(history, interval_bounds)
    )


def _read_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_readings")
