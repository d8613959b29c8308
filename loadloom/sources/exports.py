"""Readers for the intermediate CSV tables passed between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.schemas import (
    HOURLY_LOAD,
    MINUTE_POWER,
    REGISTER_NAMES,
    STATION_TEMPERATURE,
    TABLE_SCHEMAS,
)
from loadloom.sources.delimited import csv_input
from loadloom.sources.tables import Input

_HOURLY_ALIASES = {
    "time": "start_time",
    "startTime": "start_time",
    "endTime": "end_time",
    **REGISTER_NAMES,
}


def minute_input(
    spark: SparkSession, source: Input, required: Sequence[str] = MINUTE_POWER.names
) -> DataFrame:
    """Read standard minute readings with optional temperature; files are semicolon-delimited."""
    schema = f"{TABLE_SCHEMAS['minute_readings']}, air_temperature double"
    return csv_input(spark, source, schema, sep=";", required=required)


def hourly_input(
    spark: SparkSession, source: Input, required: Sequence[str] = HOURLY_LOAD.names
) -> DataFrame:
    """Read hourly register records with optional temperature.

    Files are comma-delimited and may use either the standard or the service's column names.
    """
    schema = f"{TABLE_SCHEMAS['hourly_readings']}, air_temperature double"
    return csv_input(
        spark, source, schema, sep=",", required=required, aliases=_HOURLY_ALIASES
    )


def weather_input(spark: SparkSession, source: Input) -> DataFrame:
    """Read station temperatures with optional observation ids; files are comma-delimited."""
    schema = TABLE_SCHEMAS["weather_readings"]
    weather_df = csv_input(
        spark, source, schema, sep=",", required=STATION_TEMPERATURE.names
    )
    if "observation_id" in weather_df.columns:
        return weather_df
    return weather_df.withColumn("observation_id", F.lit(None).cast("long"))
