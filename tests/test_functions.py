"""Test column expressions. The malformed input strings are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from loadloom.functions import numbers, text, times
from tests.support import make_df, collect_tuples, utc


def apply_to_values(spark, function, data_type, values):
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_tuples(
            df.select("n", function("value").alias("result"))
        )
    ]


def test_parse_instant_applies_offset_and_defaults_to_utc(spark):
    cases = {
        "2025-03-09T02:30:00Z": utc("2025-03-09 02:30"),
        "2025-03-09 02:30:00": utc("2025-03-09 02:30"),
        "2025-03-09T02:30:00.000001-01:30": utc("2025-03-09 04:00:00.000001"),
        "2025-03-09": utc("2025-03-09 00:00"),
    }
    assert apply_to_values(spark, text.parse_instant, "string", cases) == list(
        cases.values()
    )


def test_parse_wall_clock_drops_offset(spark):
    inputs = ["2025-03-31T00:00:00+02:00", "2025-03-31T00:00:00Z", "2025-03-31"]
    assert (
        apply_to_values(spark, text.parse_wall_clock, "string", inputs)
        == [datetime(2025, 3, 31)] * 3
    )


def test_malformed_timestamps_parse_to_null(spark):
    inputs = [
        "",
        "n/a",
        "2025",
        "2025-02-30",
        "2025-03-09T25:00:00",
        "2025-03-09\n",
        "now",
        None,
    ]
    for parse in (text.parse_instant, text.parse_wall_clock):
        assert apply_to_values(spark, parse, "string", inputs) == [None] * len(inputs)


def test_parse_number_accepts_only_decimal_numbers(spark):
    inputs = ["7", "-.5", "1e3", "NaN", "Infinity", "412,5", "12f", "0x10", ""]
    assert apply_to_values(spark, text.parse_number, "string", inputs) == [
        7,
        -0.5,
        1000,
        *[None] * 6,
    ]


def test_split_csv_line_handles_quoted_fields(spark):
    lines = ['a,"b,""c""",,"",5" pipe', f'"{"x" * 50_000}"']
    assert apply_to_values(spark, text.split_csv_line, "string", lines) == [
        ["a", 'b,"c"', "", "", '5" pipe'],
        ["x" * 50_000],
    ]


def test_hour_and_date_use_utc_before_and_after_epoch(spark):
    timestamps = [utc("1969-12-31 23:59:59.5"), utc("2025-03-09 00:10")]
    assert apply_to_values(spark, times.utc_hour, "timestamp", timestamps) == [23, 0]
    dates = apply_to_values(spark, times.utc_date, "timestamp", timestamps)
    assert dates == [date(1969, 12, 31), date(2025, 3, 9)]


def test_wall_clock_micros_ignores_session_timezone_dst_gap(spark):
    timestamps = [datetime(2025, 3, 9, hour, 30, 0, 1) for hour in (1, 2, 3)]
    first, second, third = apply_to_values(
        spark, times.wall_clock_micros, "timestamp_ntz", timestamps
    )
    assert second - first == third - second == times.to_micros(times.HOUR)
    assert first % 10 == 1


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    constant_df = spark.range(0, 997, numPartitions=7).select(F.lit(0.1).alias("value"))
    stats_df = constant_df.agg(
        numbers.stable_mean("value"), numbers.stable_stddev("value", sample=True)
    )
    assert tuple(stats_df.first()) == (0.1, 0.0)


def test_coefficient_of_variation_is_null_for_near_zero_mean(spark):
    def compute_cv(mean):
        return numbers.coefficient_of_variation(F.lit(0.5), mean)

    assert apply_to_values(
        spark, compute_cv, "double", [0.1 + 0.2 - 0.3, 0.0, -2.0]
    ) == [None, None, -0.25]


def test_nan_is_converted_to_null(spark):
    assert apply_to_values(
        spark, numbers.nan_to_null, "double", [math.nan, None, 0.0]
    ) == [None, None, 0]
