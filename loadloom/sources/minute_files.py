"""Read raw minute CSV exports, unquoted by default, whose columns and order can vary by file.

Both readers return one row per non-empty data ``line`` with its file's ``file_id``, ``file_name``
and ``layout``. This is the input to :func:`parse_minute_readings` and :func:`find_overlong_lines`.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName
from loadloom.functions.text import (
    parse_instant,
    parse_number,
    split_csv_line,
    split_lines,
)
from loadloom.plans.skew import explode_range, lookup_join
from loadloom.schemas import MEASURE_NAMES


@dataclass(frozen=True)
class ExportFormat:
    """The delimiter and column names of raw exports; ``measures`` maps raw to output names."""

    sep: str = ";"
    meter: str = "meter_id"
    time: str = "time"
    measures: Mapping[str, str] = field(default_factory=MEASURE_NAMES.copy)
    quoted: bool = False

    @classmethod
    def keeping(
        cls,
        columns: Sequence[str] | None,
        rename_map: Mapping[str, str] | None,
        sep: str = ";",
    ) -> "ExportFormat":
        """Build a format for time, meter and ``columns`` (default: the ten standard measures).

        Each measure uses its name in ``rename_map``, falling back to its standard name and then its
        raw name. The columns mapped to ``meter_id`` and ``timestamp_utc`` supply meter and time.
        """
        output_names = {**MEASURE_NAMES, **(rename_map or {})}
        raw_names = {name: raw for raw, name in output_names.items()}
        meter = raw_names.get("meter_id", cls.meter)
        time = raw_names.get("timestamp_utc", cls.time)
        selected_cols = MEASURE_NAMES if columns is None else columns
        measures = [raw for raw in selected_cols if raw not in (meter, time)]
        return cls(
            sep, meter, time, {raw: output_names.get(raw, raw) for raw in measures}
        )

    @property
    def wanted(self) -> list[str]:
        """The names of the raw columns to select."""
        return [self.meter, self.time, *self.measures]

    def fields(self, line: ColumnOrName) -> Column:
        """Split a line into its fields."""
        return (
            split_csv_line(line, self.sep)
            if self.quoted
            else F.split(line, re.escape(self.sep))
        )

    def layout(self, header: ColumnOrName) -> Column:
        """Return a header's field count (``width``) and selected column indices (``places``).

        Indices are 0-based, with -1 for a missing column.
        """
        names = self.fields(header)
        indices = F.transform(
            F.lit(self.wanted), lambda name: F.array_position(names, name) - 1
        )
        return F.struct(
            F.size(names).alias("width"), indices.cast("array<int>").alias("places")
        )


DEVICE_EXPORT_FORMAT = ExportFormat()


def split_export_lines(
    files_df: DataFrame, fmt: ExportFormat = DEVICE_EXPORT_FORMAT
) -> DataFrame:
    """Split the full file contents in ``file_text`` into one row per data line."""
    split_df = files_df.select(
        "file_id", "file_name", split_lines("file_text").alias("lines")
    )
    with_layout_df = split_df.withColumn("layout", fmt.layout(F.get("lines", 0)))
    data_lines = F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")
    return with_layout_df.select("file_id", "file_name", "layout", data_lines).filter(
        F.col("line") != ""
    )


def read_export_lines(
    spark: SparkSession, path: str, fmt: ExportFormat = DEVICE_EXPORT_FORMAT
) -> DataFrame:
    """Read the exports in a directory line by line, so large files can be split across tasks.

    ``file_id`` is a hash of the file path. Only the first line of a file is treated as the header;
    later lines with the same text are kept as data.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    headers_df = (
        lines_df.filter("in_first_block")
        .withColumn("read_order", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line", "read_order").alias("header"))
        .withColumn("layout", fmt.layout("header"))
    )
    with_layout_df = lookup_join(
        lines_df.filter(F.col("line") != ""), headers_df, ["file_name"]
    )
    columns = ["file_name", "layout", "line"]
    # There are no line numbers, so count the lines that match the header and restore all but one.
    header_counts_df = (
        with_layout_df.filter(F.col("line") == F.col("header"))
        .groupBy(*columns)
        .count()
    )
    repeated_headers_df = explode_range(
        header_counts_df, "copy", F.lit(2), "count"
    ).select(*columns)
    data_df = (
        with_layout_df.filter(F.col("line") != F.col("header"))
        .select(*columns)
        .union(repeated_headers_df)
    )
    return data_df.select(F.xxhash64("file_name").alias("file_id"), *columns)


def parse_minute_readings(
    lines_df: DataFrame, fmt: ExportFormat = DEVICE_EXPORT_FORMAT
) -> DataFrame:
    """Parse lines into standard minute readings, skipping any with more fields than their header.

    Missing columns, missing trailing fields and unparseable timestamps or numbers become null,
    and the row is kept.
    """
    valid_df = lines_df.withColumn("fields", fmt.fields("line")).filter(
        F.size("fields") <= F.col("layout.width")
    )
    raw_cols = {
        name: F.get("fields", F.col("layout.places")[i])
        for i, name in enumerate(fmt.wanted)
    }
    return valid_df.select(
        "file_id",
        F.nullif(raw_cols[fmt.meter], F.lit("")).alias("meter_id"),
        parse_instant(raw_cols[fmt.time]).alias("timestamp_utc"),
        *[
            parse_number(raw_cols[raw]).alias(name)
            for raw, name in fmt.measures.items()
        ],
    )


def find_overlong_lines(
    lines_df: DataFrame, fmt: ExportFormat = DEVICE_EXPORT_FORMAT
) -> DataFrame:
    """Return the lines with more fields than their header, usually two concatenated records."""
    is_overlong = F.size(fmt.fields("line")) > F.col("layout.width")
    return lines_df.filter(is_overlong).select("file_id", "file_name", "line")
