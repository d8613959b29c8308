"""Manually maintained unit catalogs: Latin-1 CSV files starting with title, header and legend lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.text import is_non_blank, split_csv_line, split_lines
from loadloom.sources.tables import Input

HEADER_LINE = 1
FIRST_DATA_LINE = 3


@dataclass(frozen=True)
class Catalog:
    """Parsed catalog files: valid units, units without an endpoint and rejected files."""

    units: DataFrame
    units_without_endpoint: DataFrame
    rejected_files: DataFrame


def catalog_input(spark: SparkSession, source: Input) -> DataFrame:
    """Return a DataFrame of catalog files unchanged, or read a folder, hashing paths into IDs."""
    if isinstance(source, DataFrame):
        return source
    return (
        spark.read.format("binaryFile")
        .load(source)
        .select(
            F.xxhash64("path").alias("catalog_id"),
            F.col("path").alias("file_name"),
            F.col("content").alias("file_bytes"),
        )
    )


def parse_catalogs(
    files: DataFrame, base_url: str, data_type: str = "Energy"
) -> Catalog:
    """Parse the units in each file, reading endpoints from the column named by ``data_type``.

    Each file must have the columns ``unit_id``, ``Name`` and ``data_type``, in any order. An
    endpoint that does not start with ``http`` is relative to ``base_url``.
    """
    required_cols = ["unit_id", "Name", data_type]
    decoded_files = (
        files.withColumn("lines", split_lines(F.decode("file_bytes", "ISO-8859-1")))
        .withColumn(
            "header", split_csv_line(F.coalesce(F.get("lines", HEADER_LINE), F.lit("")))
        )
        .withColumn("missing", F.array_except(F.lit(required_cols), "header"))
    )
    is_valid = F.size("missing") == 0

    def get_field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.nullif(value, F.lit(""))

    entries = (
        decoded_files.filter(is_valid)
        .select(
            "catalog_id", "header", F.posexplode_outer("lines").alias("line_no", "line")
        )
        .filter((F.col("line_no") >= FIRST_DATA_LINE) & (F.col("line") != ""))
        .withColumn("fields", split_csv_line("line"))
        .select(
            "catalog_id",
            "line_no",
            get_field("unit_id").alias("unit_id"),
            get_field("Name").alias("unit_name"),
            get_field(data_type).alias("api_endpoint"),
        )
    )
    endpoint = F.col("api_endpoint")
    has_endpoint = is_non_blank(endpoint)
    url = F.when(endpoint.startswith("http"), endpoint).otherwise(
        F.concat(F.lit(base_url), endpoint)
    )
    return Catalog(
        units=entries.filter(has_endpoint).withColumn("series_url", url),
        units_without_endpoint=entries.filter(~has_endpoint).drop("api_endpoint"),
        rejected_files=decoded_files.filter(~is_valid).select(
            "catalog_id",
            "file_name",
            F.array_join("missing", ", ").alias("missing_columns"),
        ),
    )
