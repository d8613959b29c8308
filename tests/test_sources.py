"""Tests for readers and writers. All payloads and files, including malformed ones, are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from loadloom.functions.times import instant
from loadloom.jobs.collection import (
    collect_building_energy,
    collect_chunks,
    crawl_listings,
    get_landing_table,
    open_requests,
    poll_meters,
)
from loadloom.operators.unit_tree import unit_descendants
from loadloom.plans.workspace import file_system
from loadloom.schemas import MissingColumnsError
from loadloom.sources import minute_files, payloads, versioned
from loadloom.sources.catalogs import parse_catalogs
from loadloom.sources.chunks import make_fetch_source, plan_chunks, make_recorded_source
from loadloom.sources.dated import DatedTable
from loadloom.sources.delimited import csv_input, write_csv
from loadloom.sources.exports import hourly_input
from loadloom.sources.history import HourlyHistory
from loadloom.sources.tables import parquet_input
from loadloom.sources.versioned import AppendTable, UpsertTable
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    make_df,
    physical_plan,
    collect_tuples,
    utc,
)


def make_responses(spark, feed, *responses, first_id=0):
    rows = [
        (
            response_id,
            feed,
            "m",
            utc("00:00"),
            utc("01:00"),
            utc("02:00"),
            status,
            payload,
        )
        for response_id, (status, payload) in enumerate(responses, first_id)
    ]
    return make_df(spark, "api_responses", rows)


class TestPayloads:
    def test_invalid_field_becomes_null_without_affecting_other_fields(self, spark):
        payload = '[{"a":"12","an":1}, {"a":{"x":[2]},"an":2,"time":"å"}, 5, {"a":1,"a":3e0,"A":9}]'
        records = payloads.parse_raw_minute_records(
            make_responses(spark, "minute", (200, payload))
        )
        assert collect_tuples(records, "item_index", "time_text", "a", "an") == [
            (0, None, None, 1),
            (1, "å", None, 2),
            (2, None, None, None),
            (3, None, 3, None),
        ]

    def test_invalid_response_yields_failure_reason_and_no_records(self, spark):
        malformed = [
            '[{"a":1},{"a"',
            '[{"a":1}]x',
            "[{'a':1}]",
            '[{"a":NaN}]',
            '{"a":1}',
            "[1]}",
        ]
        responses = [
            (None, None),
            (500, '[{"a":1}]'),
            (200, ""),
            *[(200, p) for p in malformed],
        ]
        responses_df = make_responses(spark, "minute", *responses, (200, "[]"))
        assert payloads.parse_raw_minute_records(responses_df).isEmpty()
        reasons = [
            "no_answer",
            "http_error",
            "empty_payload",
            *["malformed_payload"] * 6,
        ]
        failures = payloads.failed_responses(responses_df)
        assert collect_tuples(failures, "response_id", "reason") == list(
            enumerate(reasons)
        )

    def test_rejects_trailing_content_after_json_value(self, spark):
        suffixes = [',"x":1', ",[]", "]", '],"body":[[]', ',"complete":true}']
        responses = [(200, f'[{{"time":"x","a":1}}]{suffix}') for suffix in suffixes]
        assert payloads.parse_raw_minute_records(
            make_responses(spark, "minute", *responses)
        ).isEmpty()

    def test_json_encoded_string_is_not_parsed_as_object(self, spark):
        payload = r'["{\"a\":7}", " {\u0022a\u0022:7}", {"a":8,"time":"\"q\\"}]'
        records = payloads.parse_raw_minute_records(
            make_responses(spark, "minute", (200, payload))
        )
        assert collect_tuples(records, "a", "time_text") == [
            (None, None),
            (None, None),
            (8, '"q\\'),
        ]
        payload = r'{"data": [{"observations": ["{\"value\":7}"]}]}'
        records = payloads.weather_records(
            make_responses(spark, "weather", (200, payload))
        )
        assert collect_tuples(records, "air_temperature") == [(None,)]

    def test_temperature_uses_only_first_observation(self, spark):
        payload = """{"data": [
            {"observations": [{"value": "n/a"}, {"value": 3}]},
            {"observations": [{"value": -1.5}], "referenceTime": "2025-03-03T01:00:00+01:00"}
        ]}"""
        records = payloads.weather_records(
            make_responses(spark, "weather", (200, payload))
        )
        assert collect_tuples(records, "observed_at", "air_temperature") == [
            (None, None),
            (utc("00:00"), -1.5),
        ]

    def test_unit_energy_is_filtered_by_local_time(self, spark):
        payload = """[{"Start": "2025-03-31T00:00:00+02:00"}, {"Start": "never", "Value": 1},
            {"Start": "2025-04-01T00:00:00+02:00", "Value": 2}]"""
        responses_df = make_responses(spark, "unit_energy", (200, payload))
        records = payloads.parse_unit_energy_records(
            responses_df, date(2025, 3, 31), date(2025, 4, 1)
        )
        assert collect_tuples(records, "start_local", "energy") == [
            (datetime(2025, 3, 31), None)
        ]


class TestChunks:
    @pytest.fixture
    def chunks(self, spark):
        starts = [
            ("m", utc("2024-01-01")),
            ("done", utc("2024-01-16")),
            ("unknown", None),
        ]
        keys = make_df(spark, "id string, since timestamp", starts)
        return plan_chunks(
            keys, "hourly", key="id", start="since", end=instant(date(2024, 1, 16))
        )

    def test_last_chunk_is_clipped_to_range_end(self, chunks):
        ranges = collect_tuples(chunks, "range_start", "range_end")
        assert [(start.day, end.day) for start, end in ranges] == [
            (1, 8),
            (8, 15),
            (15, 16),
        ]

    def test_rerun_retries_only_failed_chunks(self, spark, chunks, tmp_path):
        def flaky_fetch(feed, key, start, end):
            if start.day == 8:
                raise TimeoutError("no answer")
            return 200, "[{}]"

        def collect_outcomes(fetch):
            source = make_fetch_source(fetch, parallelism=2)
            result = collect_chunks(
                spark, chunks, source, str(tmp_path), chunks_per_write=2
            )
            return [
                row[1:]
                for row in collect_tuples(result, "range_start", *outcome_columns)
            ]

        outcome_columns = ["attempts", "outcome", "record_count"]
        assert collect_outcomes(flaky_fetch) == [
            (1, "ok", 1),
            (1, "failed", None),
            (1, "ok", 1),
        ]
        assert collect_outcomes(lambda *chunk: (200, "[]")) == [
            (1, "ok", 1),
            (2, "ok", 0),
            (1, "ok", 1),
        ]
        errors = get_landing_table(spark, str(tmp_path)).read().dropna(subset="error")
        assert collect_tuples(errors, "http_status", "error") == [
            (None, "TimeoutError: no answer")
        ]

    def test_recorded_failure_is_ingested_once(self, spark, tmp_path):
        recorded = make_responses(spark, "minute", (503, "busy"))
        chunks = recorded.select("feed", "source_key", "range_start", "range_end")
        for _ in range(2):
            result = collect_chunks(
                spark, chunks, make_recorded_source(recorded), str(tmp_path)
            )
            assert collect_tuples(result, "attempts", "outcome") == [(1, "failed")]


class TestLiveServices:
    def test_poll_records_last_element_or_nulls_when_empty(self, spark, tmp_path):
        def fetch(feed, meter, start, end):
            readings = [{"a": 1}, {"a": 2, "time": start.isoformat()}]
            return 200, json.dumps(readings if meter == "awake" else [])

        meters = make_df(spark, "meters", [("awake",), ("silent",)])
        poll_meters(meters, make_fetch_source(fetch, 2), utc("10:00"), str(tmp_path))
        polls = parquet_input(spark, str(tmp_path), "live_polls")
        assert collect_tuples(polls, "meter_id", "reading_time", "a") == [
            ("awake", utc("09:55"), 2),
            ("silent", None, None),
        ]

    def test_crawl_fetches_each_listing_once_despite_cycles(self, spark, tmp_path):
        tree = {
            "top": {"a": "mid", "b": "mid", "c": "c"},
            "mid": {"d": "top", "e": "gone"},
        }
        source = {"label": "Energy", "available-data": {"date_from": "2024-01-01"}}

        def fetch(feed, listing, start, end):
            items = [
                {
                    "unit_id": unit,
                    "links": {"drilldown": {"href": f"/u/{child_listing}"}},
                }
                for unit, child_listing in tree[listing].items()
            ]
            return 200, json.dumps(
                [{**item, "datasources": [source]} for item in items]
            )

        roots = make_df(spark, "id string", [("top",)])
        units_df = crawl_listings(
            spark, roots, make_fetch_source(fetch, 2), utc("10:00"), str(tmp_path)
        )
        visits = collect_tuples(
            unit_descendants(units_df, ["top"]), "visit_order", "unit_id"
        )
        assert "".join(unit for _, unit in visits) == "adebdec"
        assert units_df.first().datasources[0].available_data.date_from == "2024-01-01"
        responses_df = get_landing_table(spark, str(tmp_path)).read()
        assert collect_tuples(responses_df, "source_key") == [
            ("gone",),
            ("mid",),
            ("top",),
        ]

    def test_resumed_crawl_reuses_fetched_listings_and_retries_failures(
        self, spark, tmp_path
    ):
        children = {"top": ["mid", "bare"], "mid": ["flaky"], "flaky": ["deep", "top"]}

        def crawl(now, failing=None):
            def fetch(feed, listing, start, end):
                links = [
                    {"drilldown": {"href": name}} for name in children.get(listing, [])
                ]
                items = [{"unit_id": "unit", "links": link} for link in links]
                return 503 if listing == failing else 200, json.dumps(items)

            version = landing_table.next_version()
            roots = make_df(spark, "id string", [("top",)] * 2)
            units_df = crawl_listings(
                spark, roots, make_fetch_source(fetch, 2), utc(now), str(tmp_path)
            )
            requested_keys = [
                name
                for (name,) in collect_tuples(
                    landing_table.added_since(version), "source_key"
                )
            ]
            return requested_keys, [
                name for (name,) in collect_tuples(units_df, "parent_id")
            ]

        landing_table = get_landing_table(spark, str(tmp_path))
        all_parent_ids = ["flaky", "flaky", "mid", "top", "top"]
        assert crawl("10:00", failing="flaky") == (
            ["bare", "flaky", "mid", "top"],
            all_parent_ids[2:],
        )
        assert crawl("10:00") == (["deep", "flaky"], all_parent_ids)
        assert crawl("11:00", failing="top") == (["top"], [])

    def test_crawl_without_roots_makes_no_requests(self, spark, tmp_path):
        roots = make_df(spark, "id string", [])
        source = make_recorded_source(make_responses(spark, "listing"))
        assert crawl_listings(
            spark, roots, source, utc("10:00"), str(tmp_path)
        ).isEmpty()
        assert get_landing_table(spark, str(tmp_path)).next_version() == 0

    def test_added_since_returns_only_new_rows_after_compaction(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path), "number int")
        table.parts_per_generation = 3
        for version in range(4):
            table.append(make_df(spark, "number int", [(version,)]), version)
        assert collect_tuples(table.added_since(2), "number") == [(2,), (3,)]
        assert all("/0000000003-" in path for path in table.added_since(3).inputFiles())
        assert table.added_since(4).isEmpty()

    def test_collects_building_energy_and_retries_only_failed_requests(
        self, spark, tmp_path
    ):
        def make_unit(unit_id, data_href=None, drilldown_href=None):
            source = {"label": "Energy", "links": {"data": {"href": data_href}}}
            links = {"drilldown": {"href": drilldown_href}}
            return {"unit_id": unit_id, "datasources": [source], "links": links}

        def run_collection(service_recovered):
            def fetch(feed, key, start, end):
                if feed == "listing":
                    root_units = [
                        make_unit("a", "/shared"),
                        make_unit("b", "/shared", "cellar"),
                        make_unit("bare"),
                    ]
                    return 200, (
                        json.dumps(root_units)
                        if key == "top"
                        else '[{"unit_id": "cut off'
                    )
                if start.day == 10 and not service_recovered:
                    return 200, '{"error": "try later"}'
                return 200, json.dumps(
                    [{"Start": f"{ts.date()}"} for ts in (start, end)]
                )

            time_args = {
                "start": date(2025, 3, 3),
                "end": date(2025, 3, 12),
                "now": utc("10:00"),
            }
            roots = make_df(spark, "id string", [("top",)])
            source = make_fetch_source(fetch, 2)
            energy_df = collect_building_energy(
                spark, roots, source, folder, base_url="x:", **time_args
            )
            with_day_df = energy_df.withColumn("day", F.day("start_local"))
            pending_requests = collect_tuples(
                open_requests(spark, folder).read(), "source_key", "attempts"
            )
            return (
                collect_tuples(
                    with_day_df, "unit_id", "ok_chunks", "failed_chunks", "day"
                ),
                pending_requests,
            )

        folder = str(tmp_path)
        no_endpoint_row = ("bare", 0, 0, None)
        assert run_collection(service_recovered=False) == (
            [
                *[(unit_id, 1, 1, day) for unit_id in "ab" for day in (3, 10)],
                no_endpoint_row,
            ],
            [("cellar", 1), ("x:/shared", 1)],
        )
        assert run_collection(service_recovered=True) == (
            [
                *[(unit_id, 2, 0, day) for unit_id in "ab" for day in (3, 10, 10)],
                no_endpoint_row,
            ],
            [("cellar", 2)],
        )
        assert get_landing_table(spark, str(tmp_path)).read().count() == 4 + 2


class TestFiles:
    def test_large_export_is_split_across_partitions_and_uses_its_own_header(
        self, spark, tmp_path
    ):
        body = "".join(f"m|{i}|2025-03-03\r\n" for i in range(3000))
        (tmp_path / "large.csv").write_bytes(
            f"meter_id|watts|time\r\n{body}1|2|3|4\n".encode()
        )
        (tmp_path / "small.csv").write_text("watts\n\n-1")
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
        export_format = minute_files.ExportFormat(
            sep="|", measures={"watts": "active_power_w"}
        )
        lines = minute_files.read_export_lines(session, str(tmp_path), export_format)

        assert lines.select(F.spark_partition_id()).distinct().count() > 4
        powers = collect_tuples(
            minute_files.parse_minute_readings(lines, export_format), "active_power_w"
        )
        assert powers == [(power,) for power in range(-1, 3000)]
        assert collect_tuples(
            minute_files.find_overlong_lines(lines, export_format), "line"
        ) == [("1|2|3|4",)]

    def test_catalogs_report_missing_endpoints_and_rejected_files(self, spark):
        valid_csv = 'T\nName,Cost,unit_id\nlegend,/x,\n"Sør, øst",/c,\n\nNo link, ,u2\n'
        contents = [
            (1, "a", valid_csv.encode("latin-1")),
            (2, "b", b"T\nName,Energy\n"),
        ]
        files = make_df(spark, "catalog_files", contents)
        catalog = parse_catalogs(files, "https://energy.example", data_type="Cost")
        assert collect_tuples(catalog.units) == [
            (1, 3, None, "Sør, øst", "/c", "https://energy.example/c")
        ]
        assert collect_tuples(catalog.units_without_endpoint) == [
            (1, 5, "u2", "No link")
        ]
        assert collect_tuples(catalog.rejected_files) == [(2, "b", "unit_id, Cost")]

    def test_csv_round_trips_and_sorts_nulls_last(self, cramped, tmp_path):
        schema = "name string, at timestamp, local timestamp_ntz, value double"
        ts = utc("2025-03-09 05:30:00.000123")
        rows = [
            (None, None, None, -0.0),
            (' a;"b" ', ts, datetime(2025, 3, 9, 2, 30), 1e-9),
        ]
        df = make_df(cramped, schema, rows)
        write_csv(df, str(tmp_path / "out"), sep=";", sort_by=["at"])
        assert read_csv_lines(tmp_path / "out")[::2] == [
            "name;at;local;value",
            ";;;-0.0",
        ]
        assert_same_rows(csv_input(cramped, str(tmp_path / "out"), schema, sep=";"), df)

    def test_headers_accept_api_field_names_and_ignore_case(self, spark, tmp_path):
        header = "startTime,import,Meter_ID,time,air_temperature,note"
        (tmp_path / "in.csv").write_text(
            f"{header}\n2025-03-03 00:10:00+00:00,5,m,2025-03-03,x,y"
        )
        readings = hourly_input(spark, str(tmp_path))
        assert readings.columns == [
            "meter_id",
            "start_time",
            "energy_import",
            "air_temperature",
        ]
        assert collect_tuples(readings) == [("m", utc("00:10"), 5, None)]

    def test_export_does_not_overwrite_existing_files(self, spark, tmp_path):
        (tmp_path / "keep.txt").write_text("mine")
        with pytest.raises(AnalysisException):
            write_csv(spark.range(1), str(tmp_path))
        assert (tmp_path / "keep.txt").read_text() == "mine"

    def test_missing_required_column_raises(self, spark, tmp_path):
        (tmp_path / "in.csv").write_text("a\n1\n")
        with pytest.raises(MissingColumnsError, match="'b'"):
            csv_input(
                spark, str(tmp_path), "a int, b int", sep=",", required=["a", "b"]
            )


class TestVersionedTables:
    SCHEMA = "key string, value int"

    def test_append_is_idempotent_and_atomic(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path), self.SCHEMA)
        df = make_df(spark, self.SCHEMA, [("a", 1)])
        assert table.read().isEmpty()
        table.append(df, 0)
        table.append(df, 0)
        with pytest.raises(PySparkException):
            table.append(df.withColumn("value", F.raise_error("lost").cast("int")), 1)
        assert collect_tuples(table.read()) == [("a", 1)]
        table.append(df, 1)
        assert table.read().count() == 2

    def test_upserts_update_and_delete_rows_across_compactions(self, spark, tmp_path):
        def make_batch(*rows):
            return make_df(spark, self.SCHEMA, rows)

        table = UpsertTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        table.parts_per_generation = 2
        table.upsert(make_batch(("a", 1), ("b", 1), ("c", 1)), 0)
        table.upsert(make_batch(("d", 2)), 1)
        table.upsert(make_batch(("a", 3)), 5, retired=make_batch(("a", 1), ("b", 1)))
        table.upsert(make_batch(("d", 4)), 6)
        assert collect_tuples(table.read()) == [("a", 3), ("c", 1), ("d", 4)]
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
        assert collect_tuples(table.read(before=6)) == [("a", 3), ("c", 1), ("d", 2)]

    def test_increments_are_summed_on_read_and_during_compaction(self, spark, tmp_path):
        schema = "key string, n long"
        table = UpsertTable(spark, str(tmp_path), schema, ["key"], merges={"n": F.sum})
        table.parts_per_generation = 2
        for version, key in [
            (0, "a"),
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "a"),
            (4, "a"),
        ]:
            table.upsert(make_df(spark, table.schema, [(key, 10**version)]), version)
        assert collect_tuples(table.read()) == [("a", 11011), ("b", 100)]
        assert collect_tuples(table.read(before=3)) == [("a", 11), ("b", 100)]

    def test_read_lists_only_directories_with_required_parts(
        self, spark, tmp_path, monkeypatch
    ):
        table = AppendTable(spark, str(tmp_path), "id long")
        table.parts_per_generation = table.versions_per_shelf = 2
        versions = [0, 1, 2, 3, 6, 7, 8, 11, 12]
        for version in versions:
            table.append(spark.range(version, version + 1, 1, 1), version)
        (tmp_path / f"{14:010d}" / f"{14:010d}-00-14-unfinished").mkdir(parents=True)
        for before in (0, 3, 5, 9):
            assert collect_tuples(table.read(before)) == [
                (n,) for n in versions if n < before
            ]
        assert collect_tuples(table.added_since(8)) == [(8,), (11,), (12,)]
        assert table.next_version() == 13

        fs, hadoop_path = file_system(spark, table.path)
        fs_spy = SimpleNamespace(exists=fs.exists, globStatus=Mock(wraps=fs.globStatus))
        monkeypatch.setattr(versioned, "file_system", lambda *_: (fs_spy, hadoop_path))
        assert collect_tuples(table.read()) == [(n,) for n in versions]
        listed_dirs = [
            call.args[0].getParent().toString() for call in fs_spy.globStatus.mock_calls
        ]
        assert [int(path[-10:]) for path in listed_dirs if f"{tmp_path}/" in path] == [
            14,
            12,
            10,
        ]

    def test_precedence_overrides_write_order(self, spark, tmp_path):
        table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], precedence=["value"]
        )
        table.upsert(make_df(spark, self.SCHEMA, [("a", 9)]), 0)
        table.upsert(make_df(spark, self.SCHEMA, [("a", 1)]), 1)
        assert collect_tuples(table.read()) == [("a", 9)]


class TestDatedTable:
    SCHEMA = "meter string, at timestamp, rank int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return DatedTable(
            spark, str(tmp_path), self.SCHEMA, ["meter", "at"], "at", ["rank"]
        )

    def rows(self, table, *records):
        return make_df(
            table.spark,
            self.SCHEMA,
            [(meter, utc(ts), rank) for meter, ts, rank in records],
        )

    def folders(self, df):
        return {
            path.rsplit("/", 1)[0].removeprefix("file://") for path in df.inputFiles()
        }

    def test_upsert_rewrites_only_folders_with_replaced_rows(self, table):
        days = [f"2025-03-0{day}" for day in (1, 2, 3)]
        table.upsert(
            self.rows(table, *[(meter, day, 5) for meter in "ab" for day in days]), 0
        )
        initial_folders = self.folders(table.read())
        superseded = self.folders(
            table.read(dates_of=self.rows(table, ("a", days[0], 0)))
        )

        incoming_rows = ("a", days[0], 6), ("a", days[1], 4), ("c", days[2], 1)
        table.upsert(self.rows(table, *incoming_rows), 1)
        table.upsert(self.rows(table, ("a", days[0], 99)), 1)

        assert (
            len(superseded) == 1
            and initial_folders - self.folders(table.read()) == superseded
        )
        assert [rank for *_, rank in collect_tuples(table.read())] == [
            6,
            5,
            5,
            5,
            5,
            5,
            1,
        ]
        assert set(collect_tuples(table.read(before=1), "rank")) == {(5,)}
        assert "Exchange" not in physical_plan(table.read())
        assert table.superseded_folders().isEmpty()
        table.upsert(self.rows(table), 2)
        assert {
            folder for (folder,) in collect_tuples(table.superseded_folders())
        } == superseded

    def test_write_amplification_is_bounded_over_a_day_of_ordered_batches(
        self, table, tmp_path
    ):
        for batch in range(96):
            # Once an hour, a batch also refetches the last minute of the previous batch.
            start_minute = max(15 * batch - (batch % 4 == 0), 0)
            minutes = table.spark.range(start_minute, 15 * batch + 15, 1, 1)
            batch_df = minutes.select(
                F.lit("m"), F.timestamp_seconds(60 * F.col("id")), F.lit(batch)
            )
            table.upsert(batch_df.toDF(*table.columns), batch)

        stored_ranks = [rank for _, rank in collect_tuples(table.read(), "at", "rank")]
        assert stored_ranks == [
            min((minute + (minute % 60 == 59)) // 15, 95) for minute in range(1440)
        ]
        files = [
            pq.ParquetFile(path).read() for path in tmp_path.glob("0*/*/*.parquet")
        ]
        write_counts = Counter(
            row for file in files for row in zip(*file.to_pydict().values())
        )
        assert max(write_counts.values()) <= 4 and write_counts.total() < 3.2 * 1440
        assert len(self.folders(table.read())) < 20


def test_repeated_header_is_parsed_as_data_for_folder_and_table_inputs(spark, tmp_path):
    text = "a;meter_id\n1;m\na;meter_id\r\na;meter_id\n2;m\n"
    (tmp_path / "export.csv").write_bytes(text.encode())
    table_lines = minute_files.split_export_lines(
        make_df(spark, "minute_files", [(1, "export.csv", text)])
    )
    for lines in (table_lines, minute_files.read_export_lines(spark, str(tmp_path))):
        actual = collect_tuples(
            minute_files.parse_minute_readings(lines), "meter_id", "active_power_w"
        )
        assert actual == [("m", 1), ("m", 2), ("meter_id", None), ("meter_id", None)]


def test_history_merge_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    def make_hourly_records(response_id, load):
        payload = f'[{{"startTime": "2025-03-03T01:00:00Z", "import": {load}}}, {{"import": 0}}]'
        responses_df = make_responses(
            spark, "hourly", (200, payload), first_id=response_id
        )
        return payloads.hourly_records(responses_df)

    initial_points = [("00:00", 1.0), ("00:00", 2.0), ("01:00", 3.0), (None, 4.0)]
    rows = [
        {"meter_id": "m", "start_time": ts and utc(ts), "energy_import": v}
        for ts, v in initial_points
    ]
    history = HourlyHistory(spark, str(tmp_path))
    for records in (
        make_hourly_records(7, "null"),
        make_hourly_records(7, "null"),
        make_hourly_records(6, 99),
    ):
        history.load(make_df(spark, "hourly_readings", rows))
        history.merge(records)
        assert collect_tuples(history.read(), "merge_action", "energy_import") == [
            ("kept", 2),
            ("updated", None),
        ]
    assert collect_tuples(history.quarantine.read(), "response_id") == [
        (None,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("table", "write"), [("records", "upsert"), ("quarantine", "append")]
)
def test_retry_completes_load_that_wrote_only_one_of_two_tables(
    spark, tmp_path, table, write
):
    def fail_write(*args):
        raise OSError("stopped")

    rows = [
        {"meter_id": "m", "start_time": ts, "energy_import": 1}
        for ts in (utc("00:00"), None)
    ]
    initial_df = make_df(spark, "hourly_readings", rows)
    responses_df = make_responses(
        spark, "hourly", (200, '[{"startTime": "2025-03-03T01:00:00Z"}]')
    )
    failing_history = HourlyHistory(spark, str(tmp_path))
    setattr(getattr(failing_history, table), write, fail_write)
    with pytest.raises(OSError, match="stopped"):
        failing_history.merge(payloads.hourly_records(responses_df), initial_df)

    history = HourlyHistory(spark, str(tmp_path))
    history.merge(payloads.hourly_records(responses_df), initial_df)
    assert collect_tuples(history.read(), "merge_action") == [("inserted",), ("kept",)]
    assert collect_tuples(history.quarantine.read(), "energy_import") == [(1,)]
