"""Tests that the poller's shuffle volume scales with readings and runs, not with the poll count."""

from loadloom.functions.times import HOUR, MINUTE
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.sources.polls import make_stored_poll_source
from loadloom.streaming.poller import MeterPoller, generate_ticks
from tests.measure import measure_queries
from tests.support import make_df, utc

POLL_COUNT = 2 * 3601


def an_hour_of_polls(spark, folder):
    start = utc("10:00")
    readings = make_df(
        spark, "minute_readings", [("m", start + n * MINUTE, n) for n in range(60)]
    )
    meters = make_df(spark, "meters", [("m",), ("off",)])
    poller = MeterPoller(
        spark,
        new_checkpoint_path(spark, "poller"),
        meters,
        make_stored_poll_source(readings),
    )
    poller.apply(generate_ticks(spark, start, start + HOUR), 1)
    assert (
        poller.polls.read().count()
        == sum(run.poll_count for run in poller.result().take(99))
        == POLL_COUNT
    )


def test_polls_are_processed_and_logged_without_being_shuffled(tmp_path):
    scenario = f"{__name__}:an_hour_of_polls"
    assert (
        measure_queries(tmp_path, "", scenario)[scenario]["shuffled"] < POLL_COUNT / 10
    )
