"""Jobs that clean raw exports and enrich them with weather data for modelling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.quality import checked_hours, quality_summary
from loadloom.operators.weather import (
    hourly_temperatures,
    with_hourly_temperature,
    with_latest_temperature,
    with_temperature_on_the_hour,
)
from loadloom.plans.workspace import materialize
from loadloom.schemas import SeriesColumns
from loadloom.sources import minute_files
from loadloom.sources.delimited import write_csv
from loadloom.sources.exports import hourly_input, minute_input, weather_input
from loadloom.sources.hourly_files import (
    SERVICE_EXPORT_FORMAT,
    HourlyExportFormat,
    read_hourly_files,
)
from loadloom.sources.tables import Input, append_to_table, parquet_input

_METER_TIME_KEY = ["meter_id", "timestamp_utc"]
_EXPORT_READERS = {
    "minute_readings": minute_input,
    "hourly_readings": hourly_input,
    "weather_readings": weather_input,
    "unit_energy": partial(parquet_input, name="unit_energy"),
}


def clean_minute_files(
    spark: SparkSession,
    files: Input,
    output: str,
    *,
    sep: str = ";",
    keep: list[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Write raw minute exports as sorted ``readings``; overlong lines go to ``quarantine``.

    ``files`` is a folder of exports or a table with one export per row. ``keep`` lists the raw
    columns to retain besides time and meter, and defaults to the ten standard measures. ``rename``
    maps raw column names to new ones, which may include ``meter_id`` and ``timestamp_utc``.
    """
    export_format = minute_files.ExportFormat.keeping(keep, rename, sep)
    if isinstance(files, DataFrame):
        lines = minute_files.split_export_lines(files, export_format)
    else:
        lines = minute_files.read_export_lines(spark, files, export_format)
    write_csv(
        minute_files.find_overlong_lines(lines, export_format), f"{output}/quarantine"
    )
    # Sorting scans its input twice, and rereading materialized rows is cheaper than reparsing.
    readings = materialize(minute_files.parse_minute_readings(lines, export_format))
    output_df = readings.drop("file_id")
    write_csv(output_df, f"{output}/readings", sep=sep, sort_by=_METER_TIME_KEY)
    return readings


def clean_hourly_files(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    export: HourlyExportFormat = SERVICE_EXPORT_FORMAT,
) -> DataFrame:
    """Write hourly exports as sorted standard ``readings``; overlong lines go to ``quarantine``."""
    parsed = read_hourly_files(spark, files, export)
    write_csv(parsed.overlong, f"{output}/quarantine")
    readings = materialize(parsed.readings)
    write_csv(readings, f"{output}/readings", sort_by=["meter_id", "start_time"])
    return readings


def check_raw_files(
    spark: SparkSession,
    files: Input,
    meters: Input,
    weather: Input,
    output: str,
    *,
    sep: str = ";",
    keep: list[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Clean raw exports, join temperatures, compute hourly averages and flag anomalous hours.

    The first retained measure is used as the load for quality checks. Writes the cleaning job's
    output, the readings ``with_temperature``, ``hours``, and a per-meter and overall ``summary``.
    """
    cleaned = clean_minute_files(
        spark, files, output, sep=sep, keep=keep, rename=rename
    )
    measures = cleaned.drop("file_id", *_METER_TIME_KEY).columns
    if not measures:
        raise ValueError("keep at least one measure to check")
    readings = with_latest_temperature(
        cleaned.drop("file_id").dropna(subset=_METER_TIME_KEY),
        parquet_input(spark, meters, "meters"),
        weather_input(spark, weather),
        "timestamp_utc",
    )
    readings = materialize(readings.drop("observed_at"))
    write_csv(readings, f"{output}/with_temperature", sep=sep)
    hourly_df = materialize(checked_hours(readings, [*measures, "air_temperature"]))
    write_csv(hourly_df, f"{output}/hours")
    series = SeriesColumns("meter_id", "hour_start", measures[0])
    write_csv(
        quality_summary(hourly_df.filter("reading_count > 0"), series),
        f"{output}/summary",
    )
    return hourly_df


def store_readings(
    spark: SparkSession, table: str, readings: Input, folder: str
) -> DataFrame:
    """Append an export to ``table`` in ``folder``, partitioned by date.

    ``table`` is minute_readings, hourly_readings, weather_readings or unit_energy.
    """
    if table not in _EXPORT_READERS:
        raise ValueError(
            f"unknown table {table!r}; choose from {list(_EXPORT_READERS)}"
        )
    df = materialize(_EXPORT_READERS[table](spark, readings))
    append_to_table(df, folder, table)
    return df


def merge_minute_temperature(
    spark: SparkSession,
    readings: Input,
    meters: Input,
    weather: Input,
    output: str,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Write hourly ``temperatures`` and the sorted minute ``readings`` joined with them.

    The CSV output is many times larger than the stored readings; ``compressed`` gzips its parts.
    """
    minute_df = minute_input(spark, readings, _METER_TIME_KEY)
    weather = weather_input(spark, weather)
    meters = parquet_input(spark, meters, "meters")
    merged = with_hourly_temperature(minute_df, meters, weather)
    if not isinstance(readings, DataFrame):
        # Materialize file input to parse it only once. Rereading a table is cheaper than a copy.
        merged = materialize(merged)
    write_csv(hourly_temperatures(weather), f"{output}/temperatures")
    output_df = merged.drop("weather_hour")
    path = f"{output}/readings"
    write_csv(output_df, path, sep=";", sort_by=_METER_TIME_KEY, compressed=compressed)
    return merged


def merge_hourly_temperature(
    spark: SparkSession, readings: Input, meters: Input, weather: Input, output: str
) -> DataFrame:
    """Write the hourly register ``readings`` joined with the temperature observed on the hour."""
    merged = with_temperature_on_the_hour(
        hourly_input(spark, readings, ["meter_id", "start_time"]),
        parquet_input(spark, meters, "meters"),
        weather_input(spark, weather),
    )
    write_csv(merged, f"{output}/readings")
    return merged
