"""Replay stored tables through the streaming jobs, restarting between micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.workspace import new_checkpoint_path, materialize
from loadloom.queries.parameters import NOW, REFIT_PERIOD, STORED_UNTIL
from loadloom.queries.peaks import fallback_forecast
from loadloom.schemas import MINUTE_POWER
from loadloom.sources.payloads import RECENCY_COLUMNS, parse_minute_records
from loadloom.sources.polls import make_stored_poll_source
from loadloom.sources.tables import read_table
from loadloom.streaming.forecasts import ForecastRefresh, PeakAlerts
from loadloom.streaming.job import StreamJob
from loadloom.streaming.poller import MeterPoller, generate_ticks
from loadloom.streaming.polls import LatestReadings, LiveMonitor, MonotonicSeries
from loadloom.streaming.readings import (
    HourlyRollup,
    MinuteIngest,
    QualityMonitor,
    SegmentTracker,
)
from loadloom.streaming.replay import split_in_time_order, replay, split_out_of_order
from loadloom.streaming.service import ForecastService

NUM_BATCHES = 3


def stream_poll_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Poll each meter once per second, logging new readings and periods without data.

    Polls are served from the fetched minute readings, from ``STORED_UNTIL`` to ``NOW``.
    """
    fetched = parse_minute_records(read_table(spark, folder, "api_responses"))
    deduplicated = materialize(
        deduplicate_by_precedence(
            fetched, ["meter_id", "timestamp_utc"], RECENCY_COLUMNS
        )
    )
    meters = read_table(spark, folder, "meters")
    job = MeterPoller(
        spark,
        new_checkpoint_path(spark, "poller"),
        meters,
        make_stored_poll_source(deduplicated),
    )
    return replay(
        job,
        split_in_time_order(
            generate_ticks(spark, STORED_UNTIL, NOW), "tick", NUM_BATCHES
        ),
    )


def stream_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Track each meter's latest live reading, and return it if it is at most five minutes old."""
    job = LatestReadings(spark, new_checkpoint_path(spark, "latest-readings"), NOW)
    return _replay_polls(job, folder)


def stream_monotonic_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a live reading to its series only if it is newer than the last one accepted."""
    job = MonotonicSeries(spark, new_checkpoint_path(spark, "monotonic-series"))
    return _replay_polls(job, folder)


def stream_live_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running power statistics over 24 hours of history and accepted live readings."""
    job = LiveMonitor(spark, new_checkpoint_path(spark, "live-monitor"))
    job.seed(read_table(spark, folder, "hourly_readings"), STORED_UNTIL)
    return _replay_polls(job, folder)


def stream_peak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on forecast peaks 30 to 45 minutes ahead, for each 15-minute window of the live feed."""
    job = PeakAlerts(
        spark,
        new_checkpoint_path(spark, "peak-alerts"),
        fallback_forecast(spark, folder),
    )
    return _replay_polls(job, folder)


def stream_minute_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest minute payloads, deduplicating refetched readings by meter and timestamp."""
    return _replay_out_of_order(
        MinuteIngest(spark, new_checkpoint_path(spark, "minute-ingest")), folder
    )


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Update hourly mean power per meter as minute readings arrive, including late data."""
    job = HourlyRollup(spark, new_checkpoint_path(spark, "hourly-rollup"))
    return _replay_out_of_order(job, folder, MINUTE_POWER.names)


def stream_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each meter's null values, negative values and missing hours as records arrive."""
    return _replay_out_of_order(
        QualityMonitor(spark, new_checkpoint_path(spark, "quality-monitor")), folder
    )


def stream_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Track each meter's continuous segments, merging them when late rows fill a gap."""
    job = SegmentTracker(spark, new_checkpoint_path(spark, "segments"))
    return _replay_out_of_order(job, folder, ["meter_id", "timestamp_utc"])


def stream_forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Add incoming hourly records to the history and refresh the meters' robust forecasts."""
    job = ForecastRefresh(
        spark,
        new_checkpoint_path(spark, "forecast-refresh"),
        *_read_meters_and_weather(spark, folder)
    )
    return _replay_out_of_order(job, folder)


def stream_refit_and_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Refit as the history grows, and log alerts for peaks 30 to 45 minutes ahead.

    Each 15-minute window is evaluated with the valleys, thresholds and lags of the records
    available at that time. The tree models are refitted every ``REFIT_PERIOD`` of event time.
    """
    output_path = new_checkpoint_path(spark, "forecast-service")
    job = ForecastService(
        spark,
        output_path,
        *_read_meters_and_weather(spark, folder),
        refit_period=REFIT_PERIOD
    )
    records = read_table(spark, folder, job.feed_table)
    return replay(job, split_in_time_order(records, "start_time", NUM_BATCHES))


def _read_meters_and_weather(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "meters"), read_table(
        spark, folder, "weather_readings"
    )


def _replay_polls(job: StreamJob, folder: str) -> DataFrame:
    polls = read_table(job.spark, folder, job.feed_table)
    return replay(job, split_in_time_order(polls, "polled_at", NUM_BATCHES))


def _replay_out_of_order(
    job: StreamJob, folder: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    records = read_table(job.spark, folder, job.feed_table).select(*columns)
    return replay(job, split_out_of_order(records, NUM_BATCHES))
