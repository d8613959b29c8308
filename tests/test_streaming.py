"""Streaming jobs must recover from a crash without losing or duplicating data."""

import pytest
from pyspark.errors import StreamingQueryException

from loadloom import MINUTE_POWER
from loadloom.functions.times import MINUTE, SECOND
from loadloom.queries.parameters import NOW, STORED_UNTIL
from loadloom.queries.peaks import fallback_forecast
from loadloom.sources.chunks import make_fetch_source
from loadloom.sources.polls import make_service_poll_source, make_stored_poll_source
from loadloom.sources.tables import read_table
from loadloom.sources.versioned import VersionedTable
from loadloom.streaming import forecasts
from loadloom.streaming.job import read_feed
from loadloom.streaming.poller import MeterPoller, generate_ticks
from loadloom.streaming.polls import LatestReadings, LiveMonitor, MonotonicSeries
from loadloom.streaming.readings import (
    HourlyRollup,
    MinuteIngest,
    QualityMonitor,
    SegmentTracker,
)
from loadloom.streaming.replay import split_in_time_order, replay, split_out_of_order
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_series_df,
    make_spaced_points,
    collect_tuples,
    utc,
)


def start_job(name, spark, tables_dir, job_dir):
    """Create a new instance of the named job, as on process startup."""
    if name == "stream_live_monitor":
        monitor = LiveMonitor(spark, job_dir)
        monitor.seed(read_table(spark, tables_dir, "hourly_readings"), STORED_UNTIL)
        return monitor
    if name == "stream_peak_alerts":
        return forecasts.PeakAlerts(
            spark, job_dir, fallback_forecast(spark, tables_dir)
        )
    if name == "stream_latest_reading":
        return LatestReadings(spark, job_dir, NOW)
    return SIMPLE_JOBS[name](spark, job_dir)


SIMPLE_JOBS = {
    "stream_monotonic_append": MonotonicSeries,
    "stream_minute_ingest": MinuteIngest,
    "stream_hourly_rollup": HourlyRollup,
    "stream_quality_summary": QualityMonitor,
    "stream_segments": SegmentTracker,
}


@pytest.mark.parametrize(
    "name",
    [
        *SIMPLE_JOBS,
        "stream_latest_reading",
        "stream_live_monitor",
        "stream_peak_alerts",
    ],
)
def test_recovers_from_crash_after_write(
    spark, sample_folder, tmp_path, monkeypatch, name
):
    def make_job():
        return start_job(name, spark, sample_folder, str(tmp_path))

    job = make_job()
    feed_df = read_table(spark, sample_folder, job.feed_table)
    is_ordered = job.feed_table == "live_polls"
    first_batch, second_batch, third_batch = (
        split_in_time_order(feed_df, "polled_at", 3)
        if is_ordered
        else split_out_of_order(feed_df, 3)
    )
    replay(job, [first_batch])

    original_write = VersionedTable._write

    def write_and_crash(table, *args):
        original_write(table, *args)
        if table.path.startswith(job.folder):
            raise RuntimeError("the process died")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(VersionedTable, "_write", write_and_crash)
        replay(job, [second_batch])
    assert_same_rows(
        replay(make_job(), [third_batch]), run_reference_sql(sample_folder, name)
    )


def test_late_row_merges_two_segments_and_deletes_the_originals(spark, tmp_path):
    def make_batch(*times):
        return make_series_df(spark, MINUTE_POWER, [(ts, 1) for ts in times])

    job = SegmentTracker(spark, str(tmp_path))
    assert replay(job, [make_batch("01:00", "04:00", "09:00")]).count() == 3
    assert collect_tuples(replay(job, [make_batch("00:30", "02:30")])) == [
        ("m", utc("00:30"), utc("04:00"), 4),
        ("m", utc("09:00"), utc("09:00"), 1),
    ]


def test_minute_ingest_quarantines_invalid_timestamps_and_failed_responses(
    spark, tmp_path
):
    # The payloads are synthetic.
    responses = [(200, '[{"time": "clock not set", "a": 1}]'), (503, "busy")]
    rows = [
        (i, "minute", "m", NOW, NOW, NOW, *response)
        for i, response in enumerate(responses)
    ]
    job = MinuteIngest(spark, str(tmp_path))
    assert replay(job, [make_df(spark, "api_responses", rows)]).isEmpty()
    assert collect_tuples(job.timeless.read(), "time_text", "active_power_w") == [
        ("clock not set", 1)
    ]
    assert collect_tuples(job.failures.read(), "response_id", "reason") == [
        (1, "http_error")
    ]


def test_rollup_writes_only_hours_affected_by_batch(spark, tmp_path):
    job = HourlyRollup(spark, str(tmp_path))
    replay(
        job,
        [make_series_df(spark, MINUTE_POWER, make_spaced_points([10] * 600, MINUTE))],
    )
    files_before = set(job.hours.read().inputFiles())
    hourly_df = replay(job, [make_series_df(spark, MINUTE_POWER, [("03:30", 71)])])
    assert spark.read.parquet(*set(hourly_df.inputFiles()) - files_before).count() == 1
    assert collect_tuples(hourly_df.filter("mean_power != 10")) == [
        ("m", utc("03:00"), 61, 11)
    ]


class TestPoller:
    START = utc("10:00")

    def ticks(self, spark, start_second, end_second):
        return generate_ticks(
            spark, self.START + start_second * SECOND, self.START + end_second * SECOND
        )

    def runs(self, log_df):
        rows = collect_tuples(
            log_df, "meter_id", "first_poll", "last_poll", "poll_count", "a"
        )
        return [
            (meter, *[(ts - self.START).seconds for ts in bounds], poll_count, power)
            for meter, *bounds, poll_count, power in rows
        ]

    def test_runs_span_batches_until_reading_is_replaced_or_stale(
        self, spark, tmp_path
    ):
        readings = [
            ("m", -300, 1),
            ("m", 10.2, 2),
            ("m", 10.7, 3),
            ("m", 20, None),
            ("M", 0, 9),
        ]
        stored_rows = [
            (meter, self.START + second * SECOND, power)
            for meter, second, power in readings
        ]
        source = make_stored_poll_source(make_df(spark, "minute_readings", stored_rows))
        job = MeterPoller(
            spark, str(tmp_path), make_df(spark, "meters", [("m",), ("off",)]), source
        )
        log_df = replay(job, [self.ticks(spark, 0, 15), self.ticks(spark, 16, 400)])
        assert self.runs(log_df) == [
            *[("m", 0, 0, 1, 1), ("m", 1, 10, 10, None), ("m", 11, 19, 9, 3)],
            *[
                ("m", 20, 320, 301, None),
                ("m", 321, 400, 80, None),
                ("off", 0, 400, 401, None),
            ],
        ]
        assert job.live_polls().dtypes == make_df(spark, "live_polls", []).dtypes

    def test_polls_dense_readings_without_broadcast_join(self, cramped, tmp_path):
        readings = [(step / 4, step) for step in range(520)] + [(70, 1000)]
        stored_rows = [
            ("m", self.START + second * SECOND, power) for second, power in readings
        ]
        source = make_stored_poll_source(
            make_df(cramped, "minute_readings", stored_rows)
        )
        job = MeterPoller(
            cramped, str(tmp_path), make_df(cramped, "meters", [("m",)]), source
        )
        assert self.runs(replay(job, [self.ticks(cramped, 0, 200)])) == [
            *[
                ("m", second, second, 1, 1000 if second == 70 else 4 * second)
                for second in range(130)
            ],
            ("m", 130, 200, 71, 519),
        ]

    def test_records_failed_polls_and_does_not_refetch_on_batch_retry(
        self, spark, tmp_path, monkeypatch
    ):
        def fetch(feed, meter, start, end):
            # Fake service with two transient failures; it also returns a future-dated reading.
            if (meter, end.second) == ("a", 10):
                raise TimeoutError("no reply")
            body = '[{"time": "2025-03-03T09:59:00Z", "a": 5}, {"time": "2025-03-04", "a": 6}]'
            return (503, "busy") if (meter, end.second) == ("b", 30) else (200, body)

        def make_poller(source):
            meters_df = make_df(spark, "meters", [("a",), ("b",)])
            return MeterPoller(
                spark, str(tmp_path), meters_df, source, period=10 * SECOND
            )

        def crash(*args, **kwargs):
            raise RuntimeError("the process died")

        job = make_poller(make_service_poll_source(make_fetch_source(fetch, 2)))
        monkeypatch.setattr(job.open_runs, "upsert", crash)
        with pytest.raises(StreamingQueryException, match="died"):
            replay(job, [self.ticks(spark, -4, 35)])
        job = make_poller(crash)
        job.catch_up(read_feed(spark, f"{tmp_path}/landing", job.feed_table))

        assert self.runs(job.result()) == [
            *[("a", 0, 0, 1, 5), ("a", 10, 10, 1, None), ("a", 20, 30, 2, 5)],
            *[("b", 0, 20, 3, 5), ("b", 30, 30, 1, None)],
        ]
        errors = collect_tuples(job.failures(), "meter_id", "error")
        assert errors == [("a", "TimeoutError: no reply"), ("b", "http_error")]
