"""Test that per-day array mode decomposition matches the window-based implementation."""

import re
from math import inf
from random import Random

import pytest
from pyspark.sql import functions as F

from loadloom.forecasting.daily import multiscale_features
from loadloom.functions.times import QUARTER_HOUR
from loadloom.operators.modes import morphological_modes
from tests.support import make_df, physical_plan, make_spaced_points, collect_tuples

SLOTS_SCHEMA = "meter_id string, slot_start timestamp, active_power_w double, air_temperature double"


@pytest.fixture(scope="module")
def slots(spark):
    """Four days: day 2 has a null power value, day 3 an infinite one, and day 4 is incomplete."""
    rng = Random(1)
    power_overrides = {100: None, 200: inf}
    rows = [
        (
            meter,
            ts,
            power_overrides.get(index, rng.randrange(50)),
            index if index % 3 else None,
        )
        for meter in ("a", "b")
        for ts, index in make_spaced_points(range(300), QUARTER_HOUR)
    ]
    return make_df(spark, SLOTS_SCHEMA, rng.sample(rows, len(rows)))


@pytest.mark.parametrize(("modes", "envelope"), [(3, 8), (2, 5)])
def test_per_day_arrays_match_per_slot_rows(slots, modes, envelope):
    daily_df = morphological_modes(slots, modes, envelope, per_day=True)
    actual = daily_df.select(
        *daily_df.columns[:2], F.inline(F.arrays_zip(*daily_df.columns[2:]))
    )
    expected = morphological_modes(slots, modes, envelope)
    assert actual.dtypes == expected.dtypes and daily_df.count() == 4
    assert repr(collect_tuples(actual)) == repr(collect_tuples(expected))


def test_daily_features_use_window_only_for_lags(slots):
    assert (
        len(re.findall(r"\bWindow\b", physical_plan(multiscale_features(slots)))) == 1
    )
    assert multiscale_features(slots.filter("air_temperature > 0")).isEmpty()
