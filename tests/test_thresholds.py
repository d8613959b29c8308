"""Thresholds are exact medians, regardless of the quantile strategy used for a meter."""

import pytest

from loadloom.functions.times import HOUR
from loadloom.operators.intervals import base_thresholds
from loadloom.plans import quantiles
from tests.support import make_df, make_spaced_points, collect_tuples

LOADS = {
    "even": [4, 1, None, 2, 9],
    "odd": [5, 5, 1],
    "long": list(range(100)),
    "none": [None],
}
MEDIANS = [("even", 3), ("long", 49.5), ("odd", 5)]


def readings(spark):
    rows = [
        (meter, *point)
        for meter, loads in LOADS.items()
        for point in make_spaced_points(loads, HOUR)
    ]
    return make_df(
        spark, "meter_id string, start_time timestamp, energy_import double", rows
    )


def test_uses_value_counts_only_for_meters_with_many_readings(
    spark, cramped, monkeypatch
):
    assert collect_tuples(base_thresholds(readings(cramped))) == MEDIANS
    monkeypatch.setattr(
        quantiles, "value_counts", lambda *_: pytest.fail("loads were counted")
    )
    assert collect_tuples(base_thresholds(readings(spark))) == MEDIANS
