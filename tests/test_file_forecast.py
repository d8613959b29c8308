"""Test the pipeline from user-supplied exports to forecasts, using synthetic files."""

import pytest

from loadloom import cli
from loadloom.functions.times import HOUR
from loadloom.jobs.forecasts import forecast_from_files
from loadloom.schemas import MissingColumnsError
from loadloom.sources.hourly_files import HourlyExportFormat
from tests.support import read_csv_lines, collect_tuples, utc

EXPORT = HourlyExportFormat(
    sep="|", meter="device", time="from", load="Wh", temperature="outside"
)


def lines(meter, hours, peak_hour, *extra_fields):
    times = {hour: f"{utc('00:00') + hour * HOUR:%Y-%m-%d %H:%M:%S}" for hour in hours}
    loads = {hour: str(50 - abs(hour % 24 - peak_hour)) for hour in hours}
    return [
        "|".join([loads[hour], meter, times[hour], *extra_fields]) for hour in hours
    ]


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    long_series = [*lines("long", range(30), 3), *lines("long", range(33, 250), 8)]
    short_series = [*lines('"a|b"', range(24), 7), *lines('"a|b"', range(48, 72), 20)]
    malformed_lines = ["5|long|never", "NaN|empty|2025-03-03", "1|2|3|4|5"]
    (folder / "one.csv").write_text(
        "\n".join(["Wh|device|from", *long_series, *short_series, *malformed_lines])
    )
    return folder


def test_raises_when_required_column_is_missing_from_all_files(spark, files, tmp_path):
    options = ["--sep", "|", "--meter", "device", "--time", "from"]
    with pytest.raises(MissingColumnsError, match="'import'"):
        cli.main(
            ["forecast-from-files", str(files), f"{tmp_path}/out", *options], spark
        )


def test_clean_minute_files_accepts_custom_time_and_meter_columns(
    spark, files, tmp_path
):
    options = [
        "--rename",
        "device=meter_id",
        "from=timestamp_utc",
        "Wh=load",
        "--keep",
        "Wh",
        "from",
    ]
    cli.main(
        ["clean-minute-files", str(files), f"{tmp_path}/out", "--sep", "|", *options],
        spark,
    )
    readings = read_csv_lines(tmp_path / "out" / "readings")
    assert readings[0] == "meter_id|timestamp_utc|load"
    assert readings[-2] == "long|2025-03-13T09:00:00.000000Z|49.0"
