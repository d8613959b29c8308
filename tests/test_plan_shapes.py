"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pyarrow.parquet as pq
import pytest
from loadloom.operators.outliers import with_rolling_flags
from loadloom.queries import buildings, daily, load, outliers, readings
from loadloom.sources.payloads import hourly_records
from loadloom.sources.tables import read_table
from tests.measure import measure_queries
from tests.support import physical_plan, discover_queries


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (readings.hourly_rollup, 1),
        (load.daily_peaks, 1),
        (outliers.daily_top_percentile, 1),
        (buildings.rolling_variability_28d, 1),
        (daily.morphological_modes, 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, tiny_folder, query, shuffles):
    plan = physical_plan(query(spark, tiny_folder))
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_time_filters_are_pushed_down_to_scan(spark, tiny_folder):
    plan = physical_plan(readings.slice_readings(spark, tiny_folder))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp_utc", plan)


def test_scan_prunes_unused_columns(spark, tiny_folder):
    plan = physical_plan(outliers.rolling_sigma_outliers(spark, tiny_folder))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<meter_id:string,timestamp_utc:timestamp,active_power_w:double>"
    }


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_folder):
    plan = physical_plan(readings.latest_readings(spark, tiny_folder))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_minute_window_scans_and_shuffles_readings_once(spark, tiny_folder):
    flagged = with_rolling_flags(read_table(spark, tiny_folder, "minute_readings"))
    flagged.toArrow()
    final_plan = physical_plan(flagged).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1
    # The other two exchanges shuffle only the last rows of each block.
    assert len(re.findall(r"- Exchange\b", final_plan)) == 3


def test_lookups_and_filters_do_not_shuffle_readings(spark, sample_folder, tmp_path):
    def read_sample(table_name):
        return read_table(spark, sample_folder, table_name)

    hourly = read_sample("hourly_readings")
    station_times = (
        hourly.join(read_sample("meters"), "meter_id")
        .select("station_id", "start_time")
        .distinct()
    )
    # Only the lookups are shuffled: each station's timestamps and the counts of distinct loads.
    shuffle_limits = {
        "calendar_features": 0,
        "export_minute_history": 0,
        "slice_readings": 10,
        "asof_temperature": 4
        * (station_times.count() + read_sample("weather_readings").count()),
        "base_peak_split": hourly.select("meter_id", "energy_import").distinct().count()
        + 100,
    }
    metrics = measure_queries(tmp_path, sample_folder, *shuffle_limits)
    for name, limit in shuffle_limits.items():
        assert metrics[name]["shuffled"] <= limit, name
        plan = physical_plan(discover_queries()[name](spark, sample_folder))
        assert not re.search(r"\bExchange\b|Cartesian|NestedLoop|Python", plan), name
