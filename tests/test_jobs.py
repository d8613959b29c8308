"""End-to-end tests that run jobs through the CLI, from input files to output files."""

import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest

from loadloom import cli
from loadloom.functions.numbers import replace_nans_with_null
from loadloom.jobs import forecasts, preparation, reports
from loadloom.operators.segments import NoUsableSegmentWarning
from loadloom.queries.parameters import BASE_URL, EXPORTED_UNIT_NAMES
from loadloom.schemas import HOURLY_COLUMNS, MINUTE_COLUMNS, MissingColumnsError
from loadloom.sources.delimited import csv_input, write_csv
from loadloom.sources.exports import minute_input
from loadloom.sources.payloads import parse_minute_records
from loadloom.sources.tables import read_table, table_path
from tests.support import (
    as_arrow,
    assert_same_rows,
    read_csv_lines,
    run_reference_sql,
    make_df,
    physical_plan,
    collect_tuples,
)

SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "timestamp[us]": "timestamp",
}


@pytest.fixture
def run(spark):
    def run_job(*args):
        cli.main([*map(str, args), "--show", "0"], spark)

    return run_job


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture(scope="module")
def files(spark, tiny_folder, sample_folder, tmp_path_factory):
    """Write the stored readings and catalogs to a temporary directory as CSV files."""
    folder = tmp_path_factory.mktemp("files")
    for name, sep in {"minute": ";", "hourly": ",", "weather": ","}.items():
        write_csv(
            read_table(spark, tiny_folder, f"{name}_readings"),
            str(folder / name),
            sep=sep,
        )
    (folder / "catalogs").mkdir()
    for row in pq.read_table(table_path(sample_folder, "catalog_files")).to_pylist():
        (folder / "catalogs" / f"{row['catalog_id']}.csv").write_bytes(
            row["file_bytes"]
        )
    return folder


@pytest.fixture
def assert_export(spark):
    def assert_csv_matches(path, expected, sep=",", without=()):
        """Assert that a CSV output matches the expected rows, ignoring columns in `without`."""
        expected = as_arrow(expected).drop_columns(list(without))
        assert expected.num_rows > 0
        fields = [
            f"{f.name} {SPARK_TYPES.get(str(f.type), f.type)}" for f in expected.schema
        ]
        assert_same_rows(
            csv_input(spark, str(path), ", ".join(fields), sep=sep), expected
        )

    return assert_csv_matches


def test_hourly_export_writes_records_and_failures(
    run, assert_export, sample_folder, out
):
    run("export-hourly-history", table_path(sample_folder, "api_responses"), out)
    assert read_csv_lines(out / "records")[0] == ",".join(HOURLY_COLUMNS)
    expected = run_reference_sql(sample_folder, "export_hourly_history")
    assert_export(out / "records", expected, without=["response_id", "item_index"])
    failures = run_reference_sql(sample_folder, "failed_responses")
    assert_export(
        out / "failures", failures.filter(failures["feed"].to_numpy() == "hourly")
    )


def test_minute_export_can_be_cleaned(spark, run, sample_folder, out):
    run(
        "export-minute-history", table_path(sample_folder, "api_responses"), out / "raw"
    )
    assert (
        read_csv_lines(out / "raw/records")[0]
        == "time;a;an;rp;rn;i1;i2;i3;u1;u2;u3;meter_id"
    )
    run("clean-minute-files", out / "raw/records", out / "clean")
    expected = parse_minute_records(read_table(spark, sample_folder, "api_responses"))
    assert_same_rows(
        minute_input(spark, f"{out}/clean/readings"), expected.select(*MINUTE_COLUMNS)
    )


def test_exports_are_cleaned_and_sorted(
    run, assert_export, sample_folder, tmp_path, out
):
    (tmp_path / "in").mkdir()
    for row in pq.read_table(table_path(sample_folder, "minute_files")).to_pylist():
        (tmp_path / "in" / f"{row['file_id']}.csv").write_bytes(
            row["file_text"].encode()
        )
    run("clean-minute-files", tmp_path / "in", out)
    expected = run_reference_sql(sample_folder, "clean_minute_files")
    assert_export(out / "readings", expected, ";", without=["file_id"])
    lines = read_csv_lines(out / "readings")[1:]
    sort_keys = [
        [(field == "", field) for field in line.split(";")[:2]] for line in lines
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(read_csv_lines(out / "quarantine")) > 1


def test_check_raw_files_selects_columns_and_flags_hourly_anomalies(
    run, files, tiny_folder, tmp_path, out
):
    # Synthetic export data.
    lines = [
        "2025-03-03T00:10:00Z;-4;-70;9;m",
        "2025-03-03T02:10:00Z;;-80;9;m",
        "n/a;1;1;9;m",
    ]
    (tmp_path / "in.csv").write_text("\n".join(["time;a;rssi;rp;meter_id", *lines]))
    inputs = tmp_path / "in.csv", table_path(tiny_folder, "meters"), files / "weather"
    run("check-raw-files", *inputs, out, "--keep", "a", "rssi", "--rename", "a=watts")
    assert read_csv_lines(out / "readings")[0] == "meter_id;timestamp_utc;watts;rssi"
    assert [
        line.split(",", 2)[2] for line in sorted(read_csv_lines(out / "hours")[1:])
    ] == [
        "1,-4.0,-70.0,,negative_value",
        "0,,,,missing_hour",
        "1,,-80.0,,null_value",
    ]
    assert any(
        line.startswith("meter,m,2,1,1,3,1,")
        for line in read_csv_lines(out / "summary")
    )


def test_stored_readings_round_trip_and_support_partition_pruning(
    spark, run, files, tiny_folder, out
):
    run("store-readings", "minute_readings", files / "minute", out)
    run("store-readings", "unit_energy", table_path(tiny_folder, "unit_energy"), out)
    for name in ("minute_readings", "unit_energy"):
        stored = read_table(spark, str(out), name)
        source = read_table(spark, tiny_folder, name)
        assert_same_rows(replace_nans_with_null(stored), replace_nans_with_null(source))
    day = date(2025, 4, 1)
    day_df = read_table(spark, str(out), "unit_energy", dates=(day, day))
    assert {start.date() for (start,) in collect_tuples(day_df, "start_local")} == {day}
    assert "PartitionFilters: [isnotnull(partition_date" in physical_plan(day_df)


def test_studies_run_on_merged_minute_readings(
    run, assert_export, files, tiny_folder, out
):
    meters = table_path(tiny_folder, "meters")
    run("merge-minute-temperature", files / "minute", meters, files / "weather", out)
    expected = run_reference_sql(tiny_folder, "minute_temperature_merge")
    assert_export(out / "readings", expected, ";", without=["weather_hour"])
    assert (
        read_csv_lines(out / "temperatures")[0]
        == "station_id,weather_hour,air_temperature"
    )
    for study in ("day-ahead-study", "multiscale-study"):
        run(study, out / "readings", out / study)
        assert_export(
            out / study / "day_coverage", run_reference_sql(tiny_folder, "day_coverage")
        )
        assert len(read_csv_lines(out / study / "errors")) == 3


def test_compressed_merge_matches_uncompressed_without_materializing(
    spark, tiny_folder, out
):
    names = "minute_readings", "meters", "weather_readings"
    tables = [read_table(spark, tiny_folder, name) for name in names]
    preparation.merge_minute_temperature(spark, *tables, str(out / "plain"))
    merged = preparation.merge_minute_temperature(
        spark, *tables, str(out), compressed=True
    )
    gz_parts = [
        part.read_bytes() for part in sorted(out.glob("readings/part-*.csv.gz"))
    ]
    lines = [
        line
        for part in gz_parts
        for line in gzip.decompress(part).decode().splitlines()[1:]
    ]
    plain_lines = read_csv_lines(out / "plain/readings")[1:]
    assert sorted(lines) == sorted(plain_lines)
    assert [line.split(";")[:2] for line in lines] == [
        line.split(";")[:2] for line in plain_lines
    ]
    assert sum(map(len, gz_parts)) < sum(map(len, plain_lines)) / 3
    assert minute_input(spark, str(out / "readings")).count() == len(plain_lines)
    assert "ExistingRDD" not in physical_plan(merged).split("Scan parquet")[0]


def test_forecasts_run_on_merged_hourly_readings(
    run, assert_export, files, tiny_folder, out
):
    meters = table_path(tiny_folder, "meters")
    run("merge-hourly-temperature", files / "hourly", meters, files / "weather", out)
    assert_export(
        out / "readings", run_reference_sql(tiny_folder, "hourly_temperature_merge")
    )
    run("robust-forecast", out / "readings", out / "robust", "--trees", 2)
    assert "base_threshold" in read_csv_lines(out / "robust/intervals")[0]
    assert any(",high," in line for line in read_csv_lines(out / "robust/forecasts"))
    run("train-peak-models", out / "readings", out / "trained", "--trees", 2)
    run("predict-peaks", out / "trained/model", out / "readings", out / "predicted")
    assert len(read_csv_lines(out / "predicted/forecasts")) > 1


def test_robust_forecast_warns_and_returns_empty_without_usable_history(spark, out):
    with pytest.warns(NoUsableSegmentWarning):
        result = forecasts.robust_forecast(
            spark, make_df(spark, "hourly_readings", []), str(out)
        )
    assert result.isEmpty()


def test_quality_report_accepts_custom_column_names(run, tmp_path, out):
    lines = ["id;at;kw", "m;2025-03-03T00:00:00Z;-1", "m;2025-03-03T08:00:00Z;1"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    options = ["--meter-column", "id", "--time-column", "at", "--power-column", "kw"]
    run("quality-report", tmp_path / "in.csv", out, *options)
    assert any(
        line.startswith("meter,m,2,0,1,9,7,")
        for line in read_csv_lines(out / "summary")
    )
    assert "missing_hour,5,m,2025-03-03T05:00:00.000000Z,,2" in read_csv_lines(
        out / "samples"
    )
    run(
        "quality-report",
        tmp_path / "in.csv",
        out / "pooled",
        *options,
        "--meter-column",
        "",
    )
    assert any(
        line.startswith("meter,all,2,")
        for line in read_csv_lines(out / "pooled/summary")
    )


def test_readings_without_meter_id_are_aggregated_as_one_meter(spark, tmp_path, out):
    lines = [f";2025-03-03T00:0{minute}:00Z;1" for minute in (1, 2, 3)]
    (tmp_path / "in.csv").write_text(
        "\n".join(["meter_id;timestamp_utc;active_power_w", *lines])
    )
    summary = reports.quality_report(spark, f"{tmp_path}/in.csv", str(out))
    assert collect_tuples(summary, "meter_id", "total_records") == [("", 1), ("*", 1)]


def test_read_meter_summary_returns_only_requested_meter(
    spark, run, files, tiny_folder, out
):
    run("meter-load-report", files / "minute", out)
    expected = run_reference_sql(tiny_folder, "meter_load_report").slice(0, 1)
    summary = reports.read_meter_summary(
        spark, str(out), expected["meter_id"][0].as_py()
    )
    assert_same_rows(summary, expected)


def test_load_reports_raise_on_missing_required_columns(spark, run, tmp_path, out):
    (tmp_path / "pooled.csv").write_text(
        "timestamp_utc;active_power_w\n2025-03-03T07:00:00Z;4\n"
    )
    (tmp_path / "timeless.csv").write_text("meter_id;active_power_w\nm;4\n")
    assert (
        reports.fleet_load_report(spark, f"{tmp_path}/pooled.csv").first().peak_hours
        == "7"
    )
    with pytest.raises(MissingColumnsError, match="meter_id"):
        run("meter-load-report", tmp_path / "pooled.csv", out)
    with pytest.raises(MissingColumnsError, match="timestamp_utc"):
        run("fleet-load-report", tmp_path / "timeless.csv")


def test_building_export_has_four_columns_per_data_type(run, awkward_folder, out):
    listings = table_path(awkward_folder, "unit_listings")
    run(
        "export-data-ranges",
        listings,
        out,
        "--base-url",
        "https://b.example",
        "--roots",
        "wide",
    )
    header, *lines = read_csv_lines(out)
    assert len(header.split(";")) == 3 + 4 * 8
    assert len(lines) == 60
    assert any("https://b.example/s/hot" in line for line in lines)


def test_variability_jobs_run_on_catalog_files(
    run, assert_export, files, sample_folder, out
):
    inputs = [files / "catalogs", table_path(sample_folder, "unit_energy")]
    run(
        "unit-variability",
        *inputs,
        out / "week",
        "--base-url",
        BASE_URL,
        "--today",
        "2025-04-13",
    )
    expected = run_reference_sql(sample_folder, "weekly_unit_variability")
    assert_export(out / "week/variability", expected, without=["catalog_id"])
    period = ["--start", "2025-03-09", "--end", "2025-04-06"]
    run(
        "unit-rolling-variability",
        *inputs,
        out / "rolling",
        "--base-url",
        BASE_URL,
        *period,
    )
    assert len(read_csv_lines(out / "week/units_without_values")) > 1
    assert len(read_csv_lines(out / "week/units_without_endpoint")) > 1
    assert len(read_csv_lines(out / "rolling/irregular_units")) > 1
    with pytest.raises(ValueError, match="either"):
        run("unit-variability", *inputs, out / "none", "--base-url", BASE_URL)


def test_named_units_are_partitioned_by_export_name(run, files, sample_folder, out):
    inputs = [files / "catalogs", table_path(sample_folder, "unit_energy")]
    options = ["--base-url", BASE_URL, "--start", "2024-04-06", "--end", "2025-04-06"]
    run("export-named-units", *inputs, out, *options, "--names", *EXPORTED_UNIT_NAMES)
    names = run_reference_sql(sample_folder, "per_unit_export")[
        "export_name"
    ].to_pylist()
    assert len(list(out.glob("units/export_name=*"))) == len(set(names)) > 0
    for name in set(names):
        header, *lines = read_csv_lines(out / "units" / f"export_name={name}")
        assert (header, len(lines)) == ("Time,Energy", names.count(name))
        assert lines == sorted(lines, key=lambda line: line.split(",")[0])


def test_run_stream_once_processes_available_files(spark, tiny_folder, out, capsys):
    read_table(spark, tiny_folder, "hourly_readings").write.parquet(f"{out}/landing")
    cli.main(
        ["run-stream", "quality-monitor", f"{out}/landing", f"{out}/job", "--once"],
        spark,
    )
    stdout = capsys.readouterr().out
    for meter in run_reference_sql(tiny_folder, "stream_quality_summary")[
        "meter_id"
    ].to_pylist():
        assert meter in stdout


@pytest.mark.parametrize(
    ("name", "complaint"), [("nope", "unknown"), ("live-monitor", "tables")]
)
def test_run_stream_raises_descriptive_error_on_invalid_arguments(
    run, out, name, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run("run-stream", name, out / "landing", out / "job")
