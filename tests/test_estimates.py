"""Test that approximate quantiles have a rank error of at most 0.1%."""

import numpy as np
import pytest

from loadloom.operators.distribution import estimated_fleet_duration_curve
from loadloom.queries import load, outliers
from tests.support import as_pandas, run_reference_sql, physical_plan

RANK_ERROR = 0.001


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (quantile + RANK_ERROR) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - RANK_ERROR) * len(values) - 1


def test_load_quantiles(spark, folder):
    readings = as_pandas(run_reference_sql(folder, "minute_powers")).dropna(
        subset="active_power_w"
    )
    estimates = as_pandas(load.approx_load_quantiles(spark, folder)).sort_values(
        "percent_level"
    )
    assert set(estimates.meter_id) == set(readings.meter_id)
    for meter, powers in readings.groupby("meter_id").active_power_w:
        meter_estimates = estimates[estimates.meter_id == meter]
        assert list(meter_estimates.percent_level) == [25, 50, 75, 95, 99]
        assert meter_estimates.power_estimate.is_monotonic_increasing
        for row in meter_estimates.itertuples():
            assert row.power_count == len(powers)
            assert_near_rank(row.power_estimate, powers, row.percent_level / 100)


def test_fleet_duration_curve(spark, folder):
    powers = as_pandas(
        run_reference_sql(folder, "minute_powers")
    ).active_power_w.dropna()
    curve = as_pandas(
        load.approx_fleet_duration_curve(spark, folder).orderBy("time_percentage")
    )
    assert list(curve.time_percentage) == list(range(101))
    assert set(curve.power_count) == {len(powers)}
    assert curve.power_estimate.is_monotonic_decreasing
    assert list(curve.power_estimate.iloc[[0, -1]]) == [powers.max(), powers.min()]
    for row in curve.itertuples():
        assert_near_rank(row.power_estimate, powers, 1 - row.time_percentage / 100)


def test_sketches_merged_across_many_partitions_stay_within_error_bound(spark):
    num_rows = 1_000_003
    readings = spark.range(num_rows, numPartitions=40).selectExpr(
        "'m' AS meter_id",
        "timestamp_seconds(id) AS timestamp_utc",
        f"double(id * 7919 % {num_rows}) AS active_power_w",
    )
    curve = estimated_fleet_duration_curve(readings)
    assert "Coalesce" not in physical_plan(curve)
    for row in curve.collect():
        assert (
            abs(row.power_estimate / num_rows - (1 - row.time_percentage / 100))
            < RANK_ERROR
        )


def test_change_thresholds(spark, folder):
    readings = as_pandas(run_reference_sql(folder, "flagged_powers")).dropna(
        subset="power_change"
    )
    estimates = as_pandas(outliers.approx_change_thresholds(spark, folder)).set_index(
        "meter_id"
    )
    assert set(estimates.index) == set(readings.meter_id)
    for meter, changes in readings.power_change.abs().groupby(readings.meter_id):
        row = estimates.loc[meter]
        assert_near_rank(row.threshold_estimate, changes, 0.99)
        assert row.change_count == len(changes)
        assert row.rapid_count == np.sum(changes > row.threshold_estimate)
