"""Tests that a robust forecast materializes history once and its fallback sorts only maximum loads."""

from loadloom import HOURLY_LOAD
from loadloom.forecasting import statistical
from loadloom.forecasting.robust import extract_usable_history
from loadloom.functions.times import HOUR
from loadloom.plans.workspace import is_columnar
from tests.support import make_df, make_series_df, make_spaced_points, collect_tuples

BOUNDS_SCHEMA = "meter_id string, interval_index int, start_hour int, end_hour int, base_threshold double"


def test_usable_history_is_already_materialized(spark):
    readings = extract_usable_history(
        make_series_df(spark, HOURLY_LOAD, make_spaced_points(range(80), HOUR))
    ).readings
    assert is_columnar(readings) and readings.count() == 80


def test_fallback_assigns_intervals_only_to_hours_of_day_and_max_loads(
    spark, monkeypatch
):
    # The morning maximum occurs twice. The same load occurs in the later interval but is not its maximum.
    loads = [{7: 61, 29: 61, 14: 61, 44: 181}.get(hour, 1) for hour in range(240)]
    history = make_series_df(spark, HOURLY_LOAD, make_spaced_points(loads, HOUR))
    intervals = make_df(
        spark, BOUNDS_SCHEMA, [("m", 0, 0, 12, 1.0), ("m", 1, 12, 24, 1.0)]
    )
    row_counts = []
    original_assign_intervals = statistical.assign_intervals

    def assign_intervals_spy(df, intervals):
        row_counts.append(df.count())
        return original_assign_intervals(df, intervals)

    monkeypatch.setattr(statistical, "assign_intervals", assign_intervals_spy)
    forecasts = statistical.whole_day_fallback(history, intervals)
    assert collect_tuples(forecasts, "total_predicted_peak", "predicted_hour") == [
        (2, 7),
        (3, 20),
    ]
    assert row_counts == [24, 4]
