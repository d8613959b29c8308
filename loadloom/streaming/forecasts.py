"""Streaming jobs that refresh forecasts and raise an alert shortly before each predicted peak."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.peak_model import SHORT_HISTORY, ForecastSettings, PeakModel
from loadloom.forecasting.rules import (
    INTERVAL_COLUMNS,
    PREDICTED_COLUMNS,
    find_due_alerts,
)
from loadloom.forecasting.running import with_model_predictions
from loadloom.forecasting.statistical import filter_remaining_intervals
from loadloom.functions.times import QUARTER_HOUR, floor_time, utc_date
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, TABLE_SCHEMAS, double_columns_ddl
from loadloom.sources.tables import Input
from loadloom.sources.versioned import AppendTable, UpsertTable
from loadloom.streaming.forecast_state import ForecastState
from loadloom.streaming.job import SEED_VERSION, StreamJob

ALERT_SCHEMA = (
    "meter_id string, interval_index int, check_time timestamp, peak_time timestamp, "
    "minutes_ahead int, predicted_amount double"
)

_INTERVAL_KEYS = ["meter_id", "interval_index"]


def forecast_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores each meter's current robust forecasts."""
    schema = (
        "meter_id string, interval_index int, start_hour int, end_hour int, as_of timestamp, "
        f"base_threshold double, {double_columns_ddl(PREDICTED_COLUMNS)}, reliability string"
    )
    return UpsertTable(spark, path, schema, _INTERVAL_KEYS)


class AlertLog:
    """An append-only alert table, deduplicated by meter, interval and check time."""

    def __init__(self, spark: SparkSession, path: str, schema: str = ALERT_SCHEMA):
        self.table = AppendTable(spark, path, f"{schema}, reading_date date")

    def add(self, alerts: DataFrame, version: int) -> None:
        """Append the ``alerts`` that have not already been logged."""
        dated = materialize(alerts.withColumn("reading_date", utc_date("check_time")))
        dates = [
            row.reading_date
            for row in dated.select("reading_date").distinct().collect()
        ]
        logged = self.table.read(before=version).filter(
            F.col("reading_date").isin(dates)
        )
        join_keys = ["meter_id", "interval_index", "check_time"]
        self.table.append(dated.join(logged, join_keys, "left_anti"), version)

    def read(self) -> DataFrame:
        """Return all alerts."""
        return self.table.read().drop("reading_date")


class PeakAlerts(StreamJob):
    """Checks static ``forecasts`` for due alerts in each quarter hour their meter is polled."""

    feed_table = "live_polls"

    def __init__(self, spark: SparkSession, folder: str, forecasts: DataFrame):
        super().__init__(spark, folder)
        self.forecasts = materialize(forecasts)
        self.alerts = AlertLog(spark, f"{folder}/alerts")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "meter_id", floor_time("polled_at", QUARTER_HOUR).alias("check_time")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.alerts.add(find_due_alerts(batch.distinct(), self.forecasts), version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ForecastRefresh(StreamJob):
    """Appends incoming hourly records to the history and refreshes the affected meters' forecasts.

    Results match the robust forecast over the full history, but everything except the tree models
    is updated incrementally; see :class:`ForecastState`. The models are trained on all meters in
    their cohort, and are retrained only when its training rows change. Each refresh is a single
    write, so a failure leaves the previous forecasts in place.
    """

    feed_table = "hourly_readings"
    default_interval = QUARTER_HOUR

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: Input,
        weather: Input,
        settings: ForecastSettings = SHORT_HISTORY,
    ):
        super().__init__(spark, folder)
        self.history = AppendTable(
            spark, f"{folder}/history", TABLE_SCHEMAS[self.feed_table]
        )
        self.state = ForecastState(spark, f"{folder}/state", meters, weather, settings)
        self.forecasts = forecast_table(spark, f"{folder}/forecasts")

    def seed(self, hourly: DataFrame) -> None:
        """Initialize the history from stored records; a no-op if already initialized.

        A meter gets its first forecast when its next record arrives.
        """
        self.history.append(hourly, SEED_VERSION)
        if self.state.next_version() == SEED_VERSION:
            self._take_in(self.history.read(before=SEED_VERSION + 1), SEED_VERSION)

    def apply(self, batch: DataFrame, version: int) -> None:
        if batch.isEmpty():
            return
        self.history.append(batch, version)
        affected = materialize(batch.select("meter_id").distinct())
        stale = self.forecasts.read(before=version).join(
            affected, "meter_id", "left_semi"
        )
        refreshed = self._forecast(materialize(self._take_in(batch, version)), version)
        self.forecasts.upsert(
            refreshed.join(affected, "meter_id", "left_semi"), version, stale
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()

    def _take_in(self, records: DataFrame, version: int) -> DataFrame:
        """Add a batch to the state as a single step and return the running forecasts."""
        with_step = HOURLY_LOAD.points(records).withColumn(
            "since", F.lit(version).cast("long")
        )
        return self.state.add(with_step, range(version, version + 1), version)

    def _forecast(self, running_forecasts: DataFrame, version: int) -> DataFrame:
        settings = self.state.settings
        intervals = materialize(
            running_forecasts.select(*INTERVAL_COLUMNS, "base_threshold")
        )
        features = materialize(self.state.features(intervals, version))
        model = PeakModel.train(features, intervals, settings, f"{self.folder}/fits")
        # Recompute the latest row, since late data can introduce a null lag into the stored one.
        latest = deduplicate_by_precedence(
            features, _INTERVAL_KEYS, ["start_time", "place"]
        ).select(
            *_INTERVAL_KEYS, F.struct("start_time", *settings.lags).alias("latest")
        )
        current = running_forecasts.drop("latest").join(latest, _INTERVAL_KEYS, "left")
        return with_model_predictions(
            materialize(filter_remaining_intervals(current)), model
        )
