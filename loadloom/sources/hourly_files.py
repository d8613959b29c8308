"""Read user-supplied hourly CSV exports, whose columns and column order can vary by file."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.schemas import MissingColumnsError
from loadloom.sources.minute_files import (
    ExportFormat,
    read_export_lines,
    find_overlong_lines,
    parse_minute_readings,
)


@dataclass(frozen=True)
class HourlyExportFormat:
    """The delimiter and source column names of hourly export files."""

    sep: str = ","
    meter: str = "meter_id"
    time: str = "startTime"
    load: str = "import"
    temperature: str = "air_temperature"


SERVICE_EXPORT_FORMAT = HourlyExportFormat()


class HourlyReadResult(NamedTuple):
    """Readings with standard column names, and the lines rejected for having too many fields."""

    readings: DataFrame
    overlong: DataFrame


def read_hourly_files(
    spark: SparkSession, path: str, fmt: HourlyExportFormat = SERVICE_EXPORT_FORMAT
) -> HourlyReadResult:
    """Read ``meter_id``, ``start_time``, ``energy_import`` and, if any file has it, temperature.

    Fields may be quoted but cannot contain line breaks. Unparseable timestamps and numbers become
    null and the row is kept. Readings without a meter id form a series keyed by the empty string.
    Raises :class:`MissingColumnsError` if the time or load column is absent from every file, since
    that means the configured names are wrong.
    """
    measures = {fmt.load: "energy_import", fmt.temperature: "air_temperature"}
    csv_format = ExportFormat(fmt.sep, fmt.meter, fmt.time, measures, quoted=True)
    lines_df = read_export_lines(spark, path, csv_format)
    indices_df = lines_df.agg(
        *[F.max(F.col("layout.places")[i]) for i in range(len(csv_format.wanted))]
    )
    missing_cols = {
        name
        for name, index in zip(csv_format.wanted, indices_df.first())
        if index == -1
    }
    if missing_required := sorted(missing_cols & {fmt.time, fmt.load}):
        raise MissingColumnsError(f"no file in {path} has {missing_required}")
    readings_df = (
        parse_minute_readings(lines_df, csv_format)
        .drop("file_id")
        .fillna("", ["meter_id"])
    )
    if fmt.temperature in missing_cols:
        readings_df = readings_df.drop("air_temperature")
    renamed_df = readings_df.withColumnRenamed("timestamp_utc", "start_time")
    return HourlyReadResult(renamed_df, find_overlong_lines(lines_df, csv_format))
