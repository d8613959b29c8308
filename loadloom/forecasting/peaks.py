"""Forecast the size and hour of the day's upcoming peaks from hourly history."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.features import interval_features, get_latest_features
from loadloom.forecasting.peak_model import (
    STANDARD,
    TARGETS,
    ForecastSettings,
    PeakModel,
)
from loadloom.forecasting.rules import INTERVAL_COLUMNS, WARNING_COLUMNS, with_warnings
from loadloom.forecasting.statistical import get_latest_times
from loadloom.functions.times import utc_hour
from loadloom.operators.intervals import intervals_with_thresholds
from loadloom.operators.selection import upsert_readings
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import is_columnar, materialize, materialize_columnar
from loadloom.schemas import FLEET_ID, HOURLY_LOAD


class NotFittedError(RuntimeError):
    """Raised when a forecast is requested before the forecaster has been fitted."""


class _TrainingData(NamedTuple):
    history: DataFrame
    features: DataFrame


class PeakForecaster:
    """Forecaster trained on ``meter_id``, ``start_time``, ``energy_import`` and ``air_temperature``.

    Temperature is optional. Predicting never modifies the fitted state.
    """

    def __init__(self, settings: ForecastSettings = STANDARD):
        self.settings = settings
        self._model: PeakModel | None = None
        self._training: _TrainingData | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PeakForecaster":
        """Load a forecaster from a model written by :meth:`PeakModel.save`."""
        try:
            model = PeakModel.load(spark, model_dir)
        except AnalysisException as error:
            raise NotFittedError(f"{model_dir} holds no fitted model") from error
        forecaster = cls(model.settings)
        forecaster._model = model
        return forecaster

    @property
    def model(self) -> PeakModel:
        """The fitted intervals, thresholds and regressors."""
        if self._model is None:
            raise NotFittedError("call fit() or load() before predicting")
        return self._model

    def fit(
        self, history: DataFrame, checkpoint_dir: str | None = None
    ) -> "PeakForecaster":
        """Compute intervals and thresholds from ``history``, and train the models on it.

        Pass ``checkpoint_dir`` to make training resumable; see :meth:`PeakModel.train`.
        """
        settings = self.settings
        if "air_temperature" not in history.columns:
            settings = replace(settings, use_temperature=False)
        points = _select_load_points(history, settings)
        history = points if is_columnar(history) else materialize_columnar(points)
        series = replace(HOURLY_LOAD, key=settings.scope)
        intervals = intervals_with_thresholds(
            _with_scope(history, settings), series, settings.day_end
        )
        features = materialize_columnar(
            _build_features(history, intervals, settings, is_stored=True)
        )
        self._model = PeakModel.train(features, intervals, settings, checkpoint_dir)
        self._training = _TrainingData(history, features)
        return self

    def predict(
        self,
        lookback: DataFrame | None = None,
        current: DataFrame | None = None,
        *,
        show_lags: bool = False,
    ) -> DataFrame:
        """Forecast each meter's modelled intervals that have not ended by its latest reading.

        ``lookback`` is the recent history and defaults to the training history. If ``current`` is
        given, it is upserted into the lookback by meter and time, and only its meters are
        forecast, each as of its latest ``current`` row. ``is_warning`` flags peaks with enough
        lead time. ``show_lags`` adds the ``feature_time`` and lags used for each prediction. Only
        the tail of a long lookback is processed; see :func:`get_latest_features`.
        """
        settings = self.model.settings
        intervals = self.model.intervals
        if lookback is None and current is None:
            history, features = self._fitted_on()
            as_of_times = get_latest_times(history)
            latest = _get_latest_interval_rows(features)
        else:
            history = (
                self._fitted_on().history
                if lookback is None
                else _select_load_points(lookback, settings)
            )
            recent_readings = history
            if current is not None:
                recent_readings = materialize(_select_load_points(current, settings))
                meters = recent_readings.select("meter_id").distinct()
                history = lookup_join(history, meters, ["meter_id"], "left_semi")
                history = upsert_readings(history, recent_readings)
            as_of_times = materialize(get_latest_times(recent_readings))
            is_remaining = F.col("end_hour") > utc_hour("as_of")
            remaining = self.with_modelled_intervals(as_of_times).filter(is_remaining)
            scoped = _with_scope(history, settings)
            latest = get_latest_features(
                scoped, intervals, remaining, settings.lags, settings.scope
            )
        scored = lookup_join(self.model.score(latest), intervals, settings.group)
        lag_cols = (
            [F.col("start_time").alias("feature_time"), *settings.lags]
            if show_lags
            else []
        )
        return with_warnings(scored.join(as_of_times, "meter_id")).select(
            *INTERVAL_COLUMNS, "as_of", "base_threshold", *lag_cols, *WARNING_COLUMNS
        )

    def features(self, history: DataFrame) -> DataFrame:
        """Build feature rows for any history using the fitted intervals."""
        settings = self.model.settings
        return _build_features(
            _select_load_points(history, settings), self.model.intervals, settings
        )

    def with_modelled_intervals(self, df: DataFrame) -> DataFrame:
        """Join each row to every modelled interval of its meter."""
        settings = self.model.settings
        intervals = self.model.modelled_intervals()
        return lookup_join(
            _with_scope(df, settings), intervals, [settings.scope], "inner"
        )

    def training_fit(self) -> DataFrame:
        """Return the training rows with their in-sample predictions."""
        return self.model.score(
            self._fitted_on().features.filter(F.col("peak_hour").isNotNull())
        )

    def latest_predictions(self) -> DataFrame:
        """Score the latest feature row per meter and modelled interval, even if it has ended."""
        scored = self.model.score(_get_latest_interval_rows(self._fitted_on().features))
        return scored.select("meter_id", "interval_index", *TARGETS.values())

    def _fitted_on(self) -> _TrainingData:
        if self._training is None:
            raise NotFittedError(
                "only fit() leaves a history; a loaded model needs a lookback"
            )
        return self._training


def _get_latest_interval_rows(features: DataFrame) -> DataFrame:
    """Return the latest row per meter and interval, sorting only rows at the latest timestamp."""
    keys = ["meter_id", "interval_index"]
    max_times = features.groupBy(*keys).agg(F.max("start_time").alias("start_time"))
    latest = lookup_join(features, max_times, max_times.columns, "left_semi")
    return materialize(deduplicate_by_precedence(latest, keys, ["place"]))


def _select_load_points(history: DataFrame, settings: ForecastSettings) -> DataFrame:
    temperature_cols = ["air_temperature"] if settings.use_temperature else []
    return HOURLY_LOAD.points(history, *temperature_cols)


def _with_scope(history: DataFrame, settings: ForecastSettings) -> DataFrame:
    # With a plain literal, the optimizer would drop the join key and plan a cross join.
    pool_key = F.when(F.col("meter_id").isNotNull(), FLEET_ID)
    return history.withColumn(settings.scope, pool_key) if settings.pooled else history


def _build_features(
    history: DataFrame,
    intervals: DataFrame,
    settings: ForecastSettings,
    is_stored: bool = False,
) -> DataFrame:
    scoped = _with_scope(history, settings)
    return interval_features(
        scoped, intervals, settings.lags, settings.scope, is_stored=is_stored
    )
