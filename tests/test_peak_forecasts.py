"""Tests for the peak forecaster and its rules, using synthetic meters with known peaks."""

import re
from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pytest

from loadloom import HOURLY_LOAD
from loadloom.forecasting import features, rules
from loadloom.forecasting.peaks import NotFittedError, PeakForecaster
from loadloom.functions.times import HOUR
from loadloom.operators.intervals import intervals_with_thresholds
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    make_series_df,
    make_spaced_points,
    collect_tuples,
    utc,
)

HISTORY_SCHEMA = "meter_id string, start_time timestamp, energy_import double, air_temperature double"
NOW = utc("2025-04-12 09:00")
PEAK_HOURS = {"early": (6, 17), "late": (9, 20)}


def make_synthetic_peak_rows():
    """Build hourly rows with two daily peaks and a noon dip; peaks are higher after colder days."""
    rng = Random(3)
    temperatures = [rng.uniform(-10, 10) for _ in range(42)]
    rows = []
    for meter, (morning, evening) in PEAK_HOURS.items():
        for ts, index in make_spaced_points(range(40 * 24 + 10), HOUR):
            day = index // 24
            hours_from_peak = abs(ts.hour - (morning if ts.hour < 12 else evening))
            load = (
                10
                if ts.hour == 12
                else (300 - 10 * temperatures[day - 1]) / (1 + hours_from_peak / 4)
            )
            rows.append((meter, ts, load + rng.random(), temperatures[day]))
    return [*rows, *[("new", NOW - i * HOUR, 5.0, 1.0) for i in range(30)]]


@pytest.fixture(scope="module")
def history(spark):
    return materialize(make_df(spark, HISTORY_SCHEMA, make_synthetic_peak_rows()))


def test_predict_before_fit_raises(history):
    with pytest.raises(NotFittedError):
        PeakForecaster().predict(history)


def test_load_without_saved_model_raises(spark, tmp_path):
    with pytest.raises(NotFittedError, match="no fitted model"):
        PeakForecaster.load(spark, str(tmp_path))


def test_lookback_expands_only_for_meters_missing_a_feature_row(spark, monkeypatch):
    hours, lags = 200 * 24, features.build_row_lags()
    first_null_index = {"whole": hours, "cold sensor": hours - 20 * 24, "no sensor": 0}
    rows = [
        (
            meter,
            ts,
            index * 7 % 23 + ts.hour % 9,
            index % 5 if index < first_null_index[meter] else None,
        )
        for meter in first_null_index
        for ts, index in make_spaced_points(
            range(hours if meter != "no sensor" else 400), HOUR
        )
    ]
    history = make_df(spark, HISTORY_SCHEMA, rows)
    intervals = intervals_with_thresholds(history)
    group_keys = ["meter_id", "interval_index"]
    expected = deduplicate_by_precedence(
        features.interval_features(history, intervals, lags), group_keys, ["place"]
    )
    tail_row_counts = []
    original_with_lags = features.with_lags

    def with_lags_spy(tail, lags):
        tail_row_counts.append(dict(tail.groupBy("meter_id").count().collect()))
        return original_with_lags(tail, lags)

    monkeypatch.setattr(features, "with_lags", with_lags_spy)
    actual = features.get_latest_features(history, intervals, intervals, lags).drop(
        "place"
    )

    assert_same_rows(actual, expected.select(*actual.columns))
    assert tail_row_counts == [
        {"whole": 10 * 23, "cold sensor": 10 * 23, "no sensor": 10 * 23 + 1},
        {"cold sensor": 40 * 23, "no sensor": 400 - 16},
    ]


def test_row_lags_skip_hour_outside_all_intervals(spark):
    increasing_df = make_series_df(
        spark, HOURLY_LOAD, make_spaced_points(range(72), HOUR)
    )
    lags = features.build_row_lags(days=1, week=False, temperature=False)
    features_df = features.interval_features(
        increasing_df, intervals_with_thresholds(increasing_df), lags
    )
    lag_hours = dict(
        collect_tuples(
            features_df.selectExpr(
                "energy_import", "energy_import - lag1_import AS age"
            )
        )
    )
    assert (lag_hours[48], lag_hours[58]) == (26, 25)


def test_warning_requires_thirty_minute_lead_time(spark):
    forecasts = make_df(
        spark,
        "predicted_hour double, meter_id string, interval_index int, start_hour int, end_hour int, "
        "as_of timestamp, base_threshold double, predicted_amount double",
        [
            (hour, "m", 1, 5, 14, utc("10:00"), 100, -3.125)
            for hour in (9.2, 10.4, 11.7, 14.0)
        ],
    )
    warnings_df = rules.filter_peak_warnings(forecasts)
    assert collect_tuples(
        warnings_df, *rules.PREDICTED_COLUMNS, "minutes_until_peak"
    ) == [
        (-3.12, 9.2, 100, 1380),
        (-3.12, 11.7, 100, 60),
    ]


def test_alert_is_due_thirty_to_forty_five_minutes_before_same_day_peak(spark):
    hours = [("m", hour) for hour in (0.25, 10.25, 10.5, 10.75, 11.0, 24.25)]
    checks = [("m", utc("10:00")), ("m", utc("23:45"))]
    alerts = rules.find_due_alerts(
        make_df(spark, "meter_id string, check_time timestamp", checks),
        make_df(spark, "meter_id string, predicted_hour double", hours),
    )
    assert collect_tuples(alerts, "peak_time", "minutes_ahead") == [
        (utc("10:30"), 30),
        (utc("10:45"), 45),
    ]
