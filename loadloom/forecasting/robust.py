"""Forecasts for short or incomplete histories, using small models with a statistical fallback."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.forecasting.peak_model import (
    SHORT_HISTORY,
    STANDARD,
    ForecastSettings,
    PeakModel,
)
from loadloom.forecasting.peaks import PeakForecaster
from loadloom.forecasting.statistical import (
    get_latest_times,
    filter_remaining_intervals,
    whole_day_fallback,
)
from loadloom.functions.numbers import positive_part
from loadloom.operators.intervals import base_thresholds
from loadloom.operators.profiles import historical_peak_hour
from loadloom.operators.segments import (
    find_segments,
    filter_readings_by_segments,
    usable_segments,
)
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize, materialize_columnar
from loadloom.schemas import HOURLY_LOAD

# Sentinel ``interval_index`` for a forecast that covers the whole day.
WHOLE_DAY = -1


class UsableHistory(NamedTuple):
    """Segments that are long enough for training, and their readings."""

    segments: DataFrame
    readings: DataFrame


class RobustForecast(NamedTuple):
    """Forecasts for all intervals of the day, including elapsed ones, and the fitted model."""

    whole_day: DataFrame
    model: PeakModel

    @property
    def forecasts(self) -> DataFrame:
        """The forecasts for each meter's remaining intervals of the day."""
        return filter_remaining_intervals(self.whole_day)


def extract_usable_history(history: DataFrame) -> UsableHistory:
    """Filter hourly readings to their usable segments, keeping temperature if present."""
    segments = materialize(usable_segments(find_segments(history)))
    temperature_cols = (
        ["air_temperature"] if "air_temperature" in history.columns else []
    )
    points = HOURLY_LOAD.points(history, *temperature_cols)
    readings = filter_readings_by_segments(points, segments).select(*points.columns)
    return UsableHistory(segments, materialize_columnar(readings))


def robust_forecast(
    usable_readings: DataFrame, settings: ForecastSettings = SHORT_HISTORY
) -> RobustForecast:
    """Forecast every meter from the readings returned by :func:`extract_usable_history`.

    ``reliability`` is ``high`` for intervals with a model and ``low`` for those using the fallback.
    """
    if settings.pooled:
        raise ValueError("a robust forecast needs each meter's own intervals")
    forecaster = PeakForecaster(settings).fit(usable_readings)
    predictions = forecaster.latest_predictions().select(
        "meter_id",
        "interval_index",
        positive_part("predicted_amount").alias("amount"),
        F.col("predicted_hour").alias("hour"),
    )
    fallback = whole_day_fallback(usable_readings, forecaster.model.intervals)
    model_peak = F.col("base_threshold") + F.col("amount")
    forecasts = fallback.join(
        predictions, ["meter_id", "interval_index"], "left"
    ).withColumns(
        {
            "predicted_amount": F.coalesce("amount", "predicted_amount"),
            "predicted_hour": F.coalesce("hour", "predicted_hour"),
            "total_predicted_peak": F.coalesce(model_peak, "total_predicted_peak"),
            "reliability": F.when(model_peak.isNotNull(), "high").otherwise(
                F.col("reliability")
            ),
        }
    )
    return RobustForecast(
        materialize(forecasts.drop("amount", "hour")), forecaster.model
    )


def forecast_with_history_fallback(
    history: DataFrame, settings: ForecastSettings = STANDARD
) -> DataFrame:
    """Fit and predict upcoming peaks, using the historical peak for meters without a model.

    ``forecast_source`` is ``model`` or ``history``. A ``history`` row holds the hour of day with
    the highest mean load and that mean. It covers the :data:`WHOLE_DAY` and is never a warning.
    """
    forecaster = PeakForecaster(settings).fit(history)
    as_of_times = materialize(get_latest_times(history))
    modelled_meters = (
        forecaster.with_modelled_intervals(as_of_times).select("meter_id").distinct()
    )
    unmodelled = lookup_join(history, modelled_meters, ["meter_id"], "left_anti")
    historical_peaks = historical_peak_hour(unmodelled).join(
        base_thresholds(unmodelled), "meter_id"
    )
    fallback_forecasts = historical_peaks.join(as_of_times, "meter_id").select(
        *["meter_id", "as_of", "base_threshold"],
        F.lit(WHOLE_DAY).alias("interval_index"),
        F.col("peak_hour").cast("double").alias("predicted_hour"),
        F.col("avg_import").alias("total_predicted_peak"),
        F.lit(False).alias("is_warning"),
        F.lit("history").alias("forecast_source"),
    )
    model_forecasts = forecaster.predict().withColumn("forecast_source", F.lit("model"))
    return model_forecasts.unionByName(fallback_forecasts, allowMissingColumns=True)
