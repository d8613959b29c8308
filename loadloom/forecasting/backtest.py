"""Backtesting of the peak forecaster on a time-based holdout set."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.forecasting.peak_model import STANDARD, TARGETS, ForecastSettings
from loadloom.forecasting.peaks import PeakForecaster
from loadloom.forecasting.rules import WARNING_COLUMNS, with_warnings
from loadloom.functions.numbers import time_of_peak
from loadloom.functions.times import instant, utc_date, utc_hour
from loadloom.plans.ordered import deduplicate_by_precedence, with_preceding_max
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD

_INTERVAL_KEY = ["meter_id", "interval_index"]


def warning_backtest(
    history: DataFrame, holdout_start: date, settings: ForecastSettings = STANDARD
) -> DataFrame:
    """Fit on readings before ``holdout_start``, then forecast at each meter's holdout timestamps.

    Each forecast uses the interval's latest feature row as of that time, given by ``feature_time``.
    ``actual_peak`` and ``actual_hour`` hold the observed peak for the same interval and date.
    """
    temperature_cols = (
        ["air_temperature"] if "air_temperature" in history.columns else []
    )
    history = materialize(HOURLY_LOAD.points(history, *temperature_cols))
    is_holdout = F.col("start_time") >= instant(holdout_start)
    forecaster = PeakForecaster(settings).fit(history.filter(~is_holdout))
    holdout = HOURLY_LOAD.points(history.filter(is_holdout)).withColumnRenamed(
        "start_time", "as_of"
    )
    loads = holdout.groupBy("meter_id", "as_of").agg(
        F.max("energy_import").alias("load")
    )
    forecast_points = forecaster.with_modelled_intervals(
        loads.withColumn("day", utc_date("as_of"))
    )
    forecast_points = materialize(
        forecast_points.filter(F.col("end_hour") > utc_hour("as_of"))
    )

    timeline = _predict_holdout(forecaster, history, is_holdout).unionByName(
        forecast_points, allowMissingColumns=True
    )
    # Predictions have a null day, so on timestamp ties they sort before the rows that use them.
    filled = with_preceding_max(
        timeline, _INTERVAL_KEY, ["as_of", "day"], "prediction", "standing"
    )
    forecasts = with_warnings(
        filled.filter(F.col("day").isNotNull()).select("*", "standing.*")
    )
    return lookup_join(
        forecasts, _compute_actual_peaks(forecast_points), [*_INTERVAL_KEY, "day"]
    ).select(
        *[
            "meter_id",
            "as_of",
            "interval_index",
            "start_hour",
            "end_hour",
            "base_threshold",
        ],
        *["feature_time", *WARNING_COLUMNS, "actual_peak", "actual_hour"],
    )


def compute_backtest_errors(backtest: DataFrame) -> DataFrame:
    """Return the MAE of peak magnitude and hour, for all forecasts and for warnings only."""

    def aggregate_errors(scope: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(scope).alias("forecasts"),
            F.count("actual_peak").alias("compared"),
            F.avg(F.abs(F.col("total_predicted_peak") - F.col("actual_peak"))).alias(
                "size_error"
            ),
            F.avg(F.abs(F.col("predicted_hour") - F.col("actual_hour"))).alias(
                "timing_error"
            ),
        )

    return aggregate_errors("all", backtest).union(
        aggregate_errors("warnings", backtest.filter("is_warning"))
    )


def _predict_holdout(
    forecaster: PeakForecaster, history: DataFrame, is_holdout: Column
) -> DataFrame:
    """Score each interval's last feature row per holdout timestamp and its last pre-holdout row."""
    holdout_time = F.when(is_holdout, F.col("start_time"))
    features = forecaster.features(history).withColumn("at", holdout_time)
    scored = forecaster.model.score(
        deduplicate_by_precedence(features, [*_INTERVAL_KEY, "at"], ["place"])
    )
    prediction = F.struct(F.col("start_time").alias("feature_time"), *TARGETS.values())
    as_of = F.col("start_time").alias("as_of")
    return materialize(
        scored.select(*_INTERVAL_KEY, as_of, prediction.alias("prediction"))
    )


def _compute_actual_peaks(forecast_points: DataFrame) -> DataFrame:
    interval_loads = forecast_points.filter(F.col("start_hour") <= utc_hour("as_of"))
    return interval_loads.groupBy(*_INTERVAL_KEY, "day").agg(
        F.max("load").alias("actual_peak"),
        utc_hour(time_of_peak("load", "as_of")).alias("actual_hour"),
    )
