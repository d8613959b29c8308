"""Entry point for streaming jobs that consume Parquet files from a landing folder."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting.peak_model import SHORT_HISTORY, ForecastSettings
from loadloom.forecasting.statistical import fallback_forecast
from loadloom.operators.intervals import intervals_with_thresholds
from loadloom.sources.tables import read_table, table_path
from loadloom.streaming.forecasts import ForecastRefresh, PeakAlerts
from loadloom.streaming.job import StreamJob, read_feed
from loadloom.streaming.polls import LatestReadings, LiveMonitor, MonotonicSeries
from loadloom.streaming.readings import (
    HourlyRollup,
    MinuteIngest,
    QualityMonitor,
    SegmentTracker,
)
from loadloom.streaming.service import ForecastService, RealTimeForecastService


def run_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    folder: str,
    *,
    tables: str | None = None,
    interval_minutes: float | None = None,
    once: bool = False,
    refit_minutes: int = 15,
    settings: ForecastSettings = SHORT_HISTORY,
) -> DataFrame:
    """Run a streaming job until stopped or, with ``once``, process the available data and exit.

    ``folder`` holds the job's checkpoint and tables. These jobs need only their input feed:
    latest-readings, monotonic-series, minute-ingest, hourly-rollup, quality-monitor, segments.
    These also need the folder of stored ``tables``: live-monitor, peak-alerts, forecast-refresh,
    forecast-service, and forecast-replay, which runs the forecast service in event time. The last
    three use the model ``settings``, and the last two refit their trees every ``refit_minutes``.
    """
    job_names = [*_FEED_ONLY_JOBS, *_TABLE_BACKED_JOBS, *_FORECASTING_JOBS]
    if name not in job_names:
        raise ValueError(f"unknown job {name!r}; choose from {job_names}")
    if name in _FEED_ONLY_JOBS:
        job = _FEED_ONLY_JOBS[name](spark, folder)
    elif tables is None:
        raise ValueError(f"{name} needs the folder of stored tables")
    elif name in _TABLE_BACKED_JOBS:
        job = _TABLE_BACKED_JOBS[name](spark, folder, tables)
    else:
        job_cls = _FORECASTING_JOBS[name]
        refit_period = timedelta(minutes=refit_minutes)
        job_kwargs = (
            {"refit_period": refit_period}
            if issubclass(job_cls, ForecastService)
            else {}
        )
        lookup_paths = table_path(tables, "meters"), table_path(
            tables, "weather_readings"
        )
        job = job_cls(spark, folder, *lookup_paths, settings, **job_kwargs)
        job.seed(read_table(spark, tables, "hourly_readings"))

    feed = read_feed(spark, landing, job.feed_table)
    if once:
        job.catch_up(feed)
    else:
        interval = (
            None if interval_minutes is None else timedelta(minutes=interval_minutes)
        )
        job.start(feed, interval).awaitTermination()
    return job.result()


def _build_live_monitor(spark: SparkSession, folder: str, tables: str) -> StreamJob:
    monitor = LiveMonitor(spark, folder)
    monitor.seed(
        read_table(spark, tables, "hourly_readings"), datetime.now(timezone.utc)
    )
    return monitor


def _build_peak_alerts(spark: SparkSession, folder: str, tables: str) -> StreamJob:
    history = read_table(spark, tables, "hourly_readings")
    return PeakAlerts(
        spark, folder, fallback_forecast(history, intervals_with_thresholds(history))
    )


_FEED_ONLY_JOBS: dict[str, Callable[[SparkSession, str], StreamJob]] = {
    "latest-readings": LatestReadings,
    "monotonic-series": MonotonicSeries,
    "minute-ingest": MinuteIngest,
    "hourly-rollup": HourlyRollup,
    "quality-monitor": QualityMonitor,
    "segments": SegmentTracker,
}
_TABLE_BACKED_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "live-monitor": _build_live_monitor,
    "peak-alerts": _build_peak_alerts,
}
_FORECASTING_JOBS: dict[str, type[ForecastRefresh | ForecastService]] = {
    "forecast-refresh": ForecastRefresh,
    "forecast-service": RealTimeForecastService,
    "forecast-replay": ForecastService,
}
