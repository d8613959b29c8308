"""Test the standard queries on small synthetic tables against hand-calculated values."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pytest import approx

from loadloom.forecasting.evaluation import persistence_backtest
from loadloom.forecasting.features import with_scaled
from loadloom.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR, SECOND
from loadloom.operators.variability import most_variable_names
from loadloom.queries import (
    buildings,
    daily,
    load,
    outliers,
    peaks,
    quality,
    readings,
    streams,
)
from loadloom.queries.parameters import BASE_URL, NOW
from loadloom.schemas import TABLE_SCHEMAS
from loadloom.sources.tables import table_path
from tests.support import arrow_table, make_df, make_spaced_points, collect_tuples, utc

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
SATURDAY = date(2025, 3, 8)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows):
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                arrow_table(rows.get(name, []), schema), table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_tables


def make_power_rows(*points):
    return [
        {"meter_id": "m", "timestamp_utc": ts, "active_power_w": w} for ts, w in points
    ]


class TestOutliers:
    @pytest.fixture
    def folder(self, tables):
        """Readings with power deltas of 0, 0, 0, 0, 10 and -30 on Monday, and 0 on Tuesday."""
        monday = make_spaced_points([20, 20, 20, 20, 20, 30, 0], MINUTE, "10:00")
        return tables(
            minute_readings=make_power_rows(*monday, (utc("2025-03-04 11:00"), 0))
        )

    def test_rapid_changes(self, spark, folder):
        # With seven sorted values, p99 is interpolated 94% of the way from the 6th to the 7th.
        assert [
            row[3:] for row in collect_tuples(outliers.rapid_changes(spark, folder))
        ] == [
            (10, approx(9.4), approx(28.8), True, False),
            (-30, approx(9.4), approx(28.8), False, True),
        ]

    def test_outlier_counts(self, spark, folder):
        counts = outliers.outlier_counts(spark, folder).filter("day_type = 'All'")
        columns = [
            f"{kind}_count"
            for kind in ("reading", "sigma", "mild", "increase", "change")
        ]
        assert collect_tuples(
            counts, "hour_of_day", *columns, "extreme_percentage"
        ) == [
            (-1, 8, 0, 1, 1, 1, 12.5),
            (10, 7, 0, 1, 1, 1, approx(100 / 7)),
            (11, 1, 0, 0, 0, 0, 0),
        ]

    def test_top_outlier_days(self, spark, folder):
        assert collect_tuples(outliers.top_outlier_days(spark, folder)) == [
            ("meter", "m", 1, MONDAY, 1),
            ("meter", "m", 2, TUESDAY, 0),
        ]

    def test_daily_top_percentile(self, spark, folder):
        top_df = outliers.daily_top_percentile(spark, folder)
        assert collect_tuples(top_df, "timestamp_utc", "day_threshold") == [
            (utc("10:05"), approx(27))
        ]


class TestProfiles:
    @pytest.fixture
    def folder(self, tables):
        """Readings that peak in hour 18 on Monday and Tuesday, and in hour 7 on Saturday."""
        powers_by_day = {0: (1, 8), 1: (3, 4), 5: (11, None)}
        points = [
            (utc(time_of_day) + day * DAY, power)
            for day, powers in powers_by_day.items()
            for time_of_day, power in zip(["07:00", "18:30"], powers)
        ]
        return tables(minute_readings=make_power_rows(*points))

    def test_peak_hour_distribution(self, spark, folder):
        actual = collect_tuples(load.peak_hour_distribution(spark, folder))
        assert actual == [("m", 7, "Weekend", 1), ("m", 18, "Weekday", 2)]

    def test_top_peak_hours(self, spark, folder):
        assert collect_tuples(load.top_peak_hours(spark, folder)) == [
            ("m", 1, 18, 2),
            ("m", 2, 7, 1),
        ]

    def test_daytype_profile(self, spark, folder):
        assert [
            row[1:] for row in collect_tuples(load.daytype_profile(spark, folder))
        ] == [
            ("Weekday", 7, 2, 2),
            ("Weekday", 18, 2, 6),
            ("Weekend", 7, 1, 11),
            ("Weekend", 18, 0, None),
        ]

    def test_minute_of_day_profile(self, spark, folder):
        profile_7am = load.minute_of_day_profile(spark, folder).filter(
            "minute_of_day = 420"
        )
        assert collect_tuples(profile_7am, "weekday_index", "mean_power") == [
            (-1, 5),
            (0, 1),
            (1, 3),
            (5, 11),
        ]

    def test_fleet_load_patterns(self, spark, folder):
        monday_rows = collect_tuples(load.fleet_load_patterns(spark, folder))[:2]
        assert monday_rows == [
            (MONDAY, 7, "Weekday", 1, 1, 8, utc("18:30"), 1, 2, 0),
            (MONDAY, 18, "Weekday", 1, 8, 8, utc("18:30"), 1, 6, 2),
        ]


def test_power_factor(spark, tables):
    pairs = [(3, 4), (-8, 6), (0, 0), (5, math.nan)]
    rows = [
        {**make_power_rows((utc("00:00"), p))[0], "reactive_power_var": q}
        for p, q in pairs
    ]
    actual = collect_tuples(load.power_factor(spark, tables(minute_readings=rows)))
    assert actual == [("m", 2, 5, approx(-0.1))]


def test_representative_days(spark, tables):
    counts = {"03": 1379, "04": 1380, "05": 1440, "08": 1400}
    points = [
        p
        for day, n in counts.items()
        for p in make_spaced_points([1] * n, MINUTE, f"2025-03-{day}")
    ]
    actual = collect_tuples(
        load.representative_days(
            spark, tables(minute_readings=make_power_rows(*points))
        )
    )
    assert actual == [("m", "Weekday", TUESDAY, 1380), ("m", "Weekend", SATURDAY, 1400)]


def test_time_based_lags(spark, tables):
    loads = [(0, 10), (5, 50), (6, 60), (6, 61), (7, 70)]
    start = utc("09:00")
    rows = [
        {"meter_id": "m", "start_time": start + d * DAY, "energy_import": w}
        for d, w in loads
    ]
    last_row = collect_tuples(
        peaks.time_based_lags(spark, tables(hourly_readings=rows))
    )[-1]
    assert last_row[2:] == (70, 61, 50, None, 10)


def test_historical_peak_hour(spark, tables):
    loads = [
        ("07:00", 9),
        ("07:30", 1),
        ("12:00", 6),
        ("2025-03-04 12:00", None),
        ("19:00", 6),
    ]
    rows = [
        {"meter_id": "m", "start_time": utc(ts), "energy_import": w} for ts, w in loads
    ]
    assert collect_tuples(
        peaks.historical_peak_hour(spark, tables(hourly_readings=rows))
    ) == [("m", 12, 6)]


def test_monitor_samples(spark, tables):
    registers = {
        "start_measure_import": 100,
        "end_measure_import": 7300,
        "energy_import": 7000,
    }
    hourly = [{"meter_id": "m", "start_time": utc("09:00"), **registers}]
    polls = [
        {"meter_id": "m", "reading_time": ts, "i2": 1500} for ts in (utc("10:00"), None)
    ]
    folder = tables(hourly_readings=hourly, live_polls=polls)
    assert collect_tuples(readings.monitor_samples(spark, folder)) == [
        ("m", "hourly", utc("09:00"), 7000, 2, 2, 2),
        ("m", "live", utc("10:00"), 0, 0, 1.5, 0),
    ]


def test_scaling_uses_population_stddev(spark):
    df = make_df(spark, "key int, x double", [(1, 2), (1, 6), (2, 5), (2, 5)])
    assert collect_tuples(with_scaled(df, ["key"], ["x"]), "x_scaled") == [
        (-1,),
        (0,),
        (0,),
        (1,),
    ]


def test_persistence_backtest_evaluates_last_20_percent(spark):
    peak_loads = [1, 1, 1, 1, 2, 5, 4]
    peak_hours = [9, 9, 9, 9, 23, 1, 1]
    rows = [
        ("m", MONDAY + n * DAY, *peak)
        for n, peak in enumerate(zip(peak_loads, peak_hours))
    ]
    schema = (
        "meter_id string, reading_date date, total_peak_load double, peak_load_hour int"
    )
    scores = persistence_backtest(make_df(spark, schema, rows))
    assert collect_tuples(scores) == [("m", 6, 2, SATURDAY, 2, 11)]


def test_unit_names_are_ranked_by_max_variability(spark):
    rows = [
        ("Lift", 0.2),
        ("Lift", 0.9),
        ("Fan", 0.9),
        ("Pump", 0.5),
        (None, 3),
        ("Idle", None),
    ]
    ranked = most_variable_names(
        make_df(spark, "unit_name string, ratio double", rows), "ratio", 2
    )
    assert collect_tuples(ranked) == [(1, "Fan", 0.9), (2, "Lift", 0.9)]


class TestBuildings:
    @pytest.fixture
    def folder(self, tables):
        """Seven units that used 0 to 6 kWh in the last year; the first is a solar plant."""

        def make_datasources(n):
            links = [
                ("Energy", f"/e{n}"),
                ("ENERGY", "/z"),
                ("Co2", "http://x/c"),
                ("cost", "/k"),
            ]
            return [
                {"label": label, "links": {"data": {"href": href}}}
                for label, href in links
            ]

        units = [
            {
                "parent_id": "bld-1",
                "list_position": n,
                "unit_id": f"u{n}",
                "unit_name": "Kontor" if n else "Tak Solceller",
                "datasources": make_datasources(n),
            }
            for n in range(7)
        ]
        energy = [
            {"series_url": f"{BASE_URL}/e{n}", "start_local": ts, "energy": usage}
            for n in range(1, 7)
            for ts, usage in [
                (datetime(2024, 4, 9, 10, 20), n),
                (datetime(2024, 4, 9, 10, 19), 99),
            ]
        ]
        return tables(unit_listings=units, unit_energy=energy)

    def test_unit_energy_links(self, spark, folder):
        links = collect_tuples(
            buildings.unit_energy_links(spark, folder), "unit_id", "energy_link"
        )
        assert links == [(f"u{n}", f"{BASE_URL}/z") for n in range(7)]

    def test_unit_link_matrix(self, spark, folder):
        matrix = buildings.unit_link_matrix(spark, folder)
        links = collect_tuples(matrix, "energy_link", "co2_link", "cost_link")
        assert links == [(f"{BASE_URL}/e{n}", "http://x/c", "") for n in range(7)]

    def test_unit_usage_report(self, spark, folder):
        report = buildings.unit_usage_report(spark, folder)
        assert collect_tuples(report, "usage_rank", "total_usage", "unit_group") == [
            *[(rank, 7 - rank, "priority") for rank in range(1, 6)],
            (6, 1, "other"),
            (7, 0, "priority"),
        ]


def loads(*rows):
    return [
        {"meter_id": m, "start_time": ts, "energy_import": load} for m, ts, load in rows
    ]


def test_resample_quarter_hours(spark, tables):
    points = [("10:14:59.999", 4), ("10:15", 6), ("10:29", math.nan), ("10:45", None)]
    folder = tables(
        minute_readings=make_power_rows(*[(utc(ts), power) for ts, power in points])
    )
    assert [
        row[1:]
        for row in collect_tuples(readings.resample_quarter_hours(spark, folder))
    ] == [
        (utc("10:00"), 1, 4),
        (utc("10:15"), 2, 6),
        (utc("10:30"), 0, None),
        (utc("10:45"), 1, None),
    ]


def test_calendar_features(spark, tables):
    timestamps = None, utc("2025-03-30 23:59:59.999"), utc("2025-03-31 00:00")
    folder = tables(minute_readings=make_power_rows(*[(ts, 1) for ts in timestamps]))
    assert [
        row[2:] for row in collect_tuples(readings.calendar_features(spark, folder))
    ] == [
        (None,) * 10,
        (date(2025, 3, 30), 3, 30, 23, 59, 6, "Sunday", "23:59", 1439, True),
        (date(2025, 3, 31), 3, 31, 0, 0, 0, "Monday", "00:00", 0, False),
    ]


def test_complete_day_readings(spark, tables):
    at_threshold = make_spaced_points([None] * 1152, MINUTE)
    below_threshold = make_spaced_points([1] * 1151, MINUTE, "2025-03-04")
    folder = tables(minute_readings=make_power_rows(*at_threshold, *below_threshold))
    complete_df = readings.complete_day_readings(spark, folder)
    assert (
        collect_tuples(complete_df, "timestamp_utc", "active_power_w") == at_threshold
    )


def test_meter_statistics(spark, tables):
    folder = tables(
        minute_readings=make_power_rows(
            *make_spaced_points([9, 1, math.nan, 1, 5], MINUTE), (None, 99)
        )
    )
    # The quartiles of 1, 1, 5, 9 are interpolated at indices 0.75, 1.5 and 2.25.
    assert collect_tuples(load.meter_statistics(spark, folder)) == [
        (
            "m",
            5,
            4,
            utc("00:00"),
            utc("00:04"),
            4,
            approx(math.sqrt(44 / 3)),
            1,
            1,
            3,
            6,
            9,
        )
    ]


class TestUntidyHours:
    @pytest.fixture
    def folder(self, tables):
        """Meter "a" has gaps of exactly 90 minutes and 2.5 hours; meter "B" sorts before it."""
        a_points = [
            ("00:00", -1),
            ("01:30", 0),
            ("04:00", None),
            ("04:00", -3),
            (None, -9),
        ]
        b_points = [("00:00", -1)] * 2 + [("00:00", -4), ("01:00", -5), ("02:00", -6)]
        rows = [("a", *row) for row in a_points] + [("B", *row) for row in b_points]
        return tables(
            hourly_readings=loads(*[(m, ts and utc(ts), v) for m, ts, v in rows])
        )

    def test_anomaly_timeline(self, spark, folder):
        timeline = collect_tuples(quality.anomaly_timeline(spark, folder))
        negatives = [
            ("B", 0, -4),
            ("B", 0, -1),
            ("B", 0, -1),
            ("a", 0, -1),
            ("B", 1, -5),
        ]
        negatives += [("B", 2, -6), ("a", 4, -3)]
        assert [(*row[:3], row[3].hour, *row[4:]) for row in timeline] == [
            *[("missing_hour", n, "a", n + 1, None, 3) for n in range(3)],
            *[("negative_value", n, *row, 7) for n, row in enumerate(negatives)],
            ("null_value", 0, "a", 4, None, 1),
        ]

    def test_anomaly_samples(self, spark, folder):
        columns = "anomaly_type", "sample_rank", "energy_import", "more_count"
        assert collect_tuples(quality.anomaly_samples(spark, folder), *columns) == [
            *[("missing_hour", rank, None, 0) for rank in (1, 2, 3)],
            *[
                ("negative_value", n, v, 2)
                for n, v in enumerate([-4, -1, -1, -1, -5], 1)
            ],
            ("null_value", 1, None, 0),
        ]

    def test_gap_summary(self, spark, folder):
        assert collect_tuples(quality.gap_summary(spark, folder)) == [
            ("B", 1, utc("00:00"), utc("02:00"), 5, 0, None),
            ("a", 1, utc("00:00"), utc("01:30"), 2, 1, 2.5),
            ("a", 2, utc("04:00"), utc("04:00"), 2, 1, 2.5),
        ]

    def test_hour_of_day_profile(self, spark, folder):
        assert collect_tuples(load.hour_of_day_profile(spark, folder)) == [
            *[("B", 0, 3, -2, -1), ("B", 1, 1, -5, -5), ("B", 2, 1, -6, -6)],
            *[("a", 0, 1, -1, -1), ("a", 1, 1, 0, 0), ("a", 4, 1, -3, -3)],
        ]

    def test_dataset_overview(self, spark, folder):
        assert collect_tuples(quality.dataset_overview(spark, folder)) == [
            ("hourly_readings", 10, utc("00:00"), utc("04:00"), 2),
            ("minute_readings", 0, None, None, 0),
        ]


def test_trailing_day_readings(spark, tables):
    timestamps = NOW - DAY - SECOND, NOW - DAY, NOW, NOW + SECOND, None
    folder = tables(hourly_readings=loads(*[("m", ts, math.nan) for ts in timestamps]))
    actual = collect_tuples(
        readings.trailing_day_readings(spark, folder), "start_time", "energy_import"
    )
    assert actual == [(NOW - DAY, None), (NOW, None)]


def test_latest_readings(spark, tables):
    points = [
        *make_spaced_points(range(25), DAY),
        (utc("2025-03-27"), None),
        (utc("2025-03-27"), 3),
    ]
    folder = tables(hourly_readings=loads(*[("m", *point) for point in points]))
    actual = collect_tuples(
        readings.latest_readings(spark, folder), "recency_rank", "energy_import"
    )
    assert actual == list(enumerate([None, 24, 3, *range(23, 2, -1)], 1))


def observations(*points):
    return {
        "meters": [{"meter_id": "m", "station_id": "s"}],
        "weather_readings": [
            {
                "observation_id": n,
                "station_id": "s",
                "observed_at": ts,
                "air_temperature": degrees,
            }
            for n, (ts, degrees) in enumerate(points)
        ],
    }


def test_hourly_temperature_merge(spark, tables):
    weather = observations(
        (utc("10:00"), 1), (utc("10:00"), math.nan), (utc("11:00:01"), 3)
    )
    rows = loads(
        ("m", utc("10:59"), 1), ("m", utc("11:10"), 2), ("unlisted", utc("10:00"), 3)
    )
    merged = readings.hourly_temperature_merge(
        spark, tables(hourly_readings=rows, **weather)
    )
    actual = collect_tuples(
        merged, "energy_import", "observation_id", "air_temperature"
    )
    assert actual == [(1, 0, 1), (1, 1, None), (2, None, None), (3, None, None)]


def test_multiscale_daily_features(spark, tables):
    # Each iteration halves an isolated spike of 8. The third mode is -1 in 14 surrounding slots.
    spike_day = [18 if slot == 41 else 10 for slot in range(96)]
    minute_rows = make_power_rows(
        *make_spaced_points([*spike_day, *[10] * 96, *[10] * 95], QUARTER_HOUR)
    )
    weather = observations(*make_spaced_points([2] * 6 + [6] * 18, HOUR))
    daily_df = daily.multiscale_daily_features(
        spark, tables(minute_readings=minute_rows, **weather)
    )
    assert [row[1:] for row in collect_tuples(daily_df)] == [
        (MONDAY, 4, 2, 1, 4, 2, 1, 14, 10.25, 5, None, None, None),
        (TUESDAY, 0, 0, 0, 0, 0, 0, 0, 0, 6, 4, None, None),
    ]


def test_unit_data_ranges(spark, tables):
    date_ranges = {
        "Energy": ("2020-01-01", "2021-01-01"),
        "\tENERGY ": ("2024-01-01T00:00:00-01:00", "2024-01-03"),
        "Cost": ("2024-01-01 01:00:00", "2024-01-01"),
        "Co2": ("2024-02-30", "2024-03-01"),
    }
    sources = [
        {"label": label, "available_data": {"date_from": start, "date_to": end}}
        for label, (start, end) in date_ranges.items()
    ]
    unit = {
        "parent_id": "bld-1",
        "list_position": 0,
        "unit_id": "u",
        "datasources": sources,
    }
    ranges = buildings.unit_data_ranges(spark, tables(unit_listings=[unit]))
    assert ranges.count() == 8
    assert collect_tuples(
        ranges.filter("date_to != ''"), "data_type", "data_link", "duration_days"
    ) == [
        ("Co2", "", None),
        ("Cost", "", -1),
        ("Energy", "", 1),
    ]


def test_stream_monotonic_append(spark, tables):
    # Null, first reading, its correction, future timestamp, out-of-order reading, new maximum.
    event_times = [None, "10:00", "10:00", "10:30", "10:05", "10:31"]
    polls = [
        {
            "poll_id": n,
            "meter_id": "m",
            "polled_at": ts,
            "reading_time": t and utc(t),
            "i1": n,
        }
        for n, (ts, t) in enumerate(make_spaced_points(event_times, MINUTE, "10:00"))
    ]
    accepted = streams.stream_monotonic_append(spark, tables(live_polls=polls))
    actual = collect_tuples(accepted, "poll_id", "sample_power", "current1")
    assert actual == [(1, 0, 0.001), (3, 0, 0.003), (5, 0, 0.005)]
