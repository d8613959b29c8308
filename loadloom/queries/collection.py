"""Queries that ingest API responses and raw files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.jobs import collection, preparation
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.queries.parameters import (
    CHECKED_MEASURES,
    LAST_FOUR_WEEKS,
    NOW,
    STORED_UNTIL,
)
from loadloom.schemas import MINUTE_COLUMNS
from loadloom.sources import payloads
from loadloom.sources.chunks import plan_meter_chunks, make_recorded_source
from loadloom.sources.tables import read_table


def collect_meter_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each meter's time ranges in chunks, reporting which succeeded, failed or are pending."""
    outcomes = collection.collect_chunks(
        spark,
        plan_meter_chunks(read_table(spark, folder, "meters"), STORED_UNTIL, NOW),
        make_recorded_source(read_table(spark, folder, "api_responses")),
        new_checkpoint_path(spark, "collection"),
    )
    return outcomes.select(F.col("source_key").alias("meter_id"), "*").drop(
        "source_key"
    )


def failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """List responses from any feed that yielded no records, with the reason, for refetching."""
    return payloads.failed_responses(read_table(spark, folder, "api_responses"))


def export_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Parse hourly API responses into a typed table of register readings and export it."""
    responses = read_table(spark, folder, "api_responses")
    return collection.export_hourly_history(
        spark, responses, new_checkpoint_path(spark, "hourly-export")
    )


def export_minute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Convert minute API responses into the raw minute export."""
    responses = read_table(spark, folder, "api_responses")
    return collection.export_minute_history(
        spark, responses, new_checkpoint_path(spark, "minute-export")
    )


def standardize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize fetched minute records to the standard schema and UTC, keeping duplicates."""
    records = payloads.parse_minute_records(read_table(spark, folder, "api_responses"))
    return records.select(*MINUTE_COLUMNS)


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten weather API responses into a temperature series per station."""
    responses = read_table(spark, folder, "api_responses")
    return collection.ingest_weather(
        spark, responses, new_checkpoint_path(spark, "weather")
    )


def ingest_unit_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Parse building API responses into local-time energy series for the last four weeks."""
    responses = read_table(spark, folder, "api_responses")
    output_path = new_checkpoint_path(spark, "unit-energy")
    return collection.ingest_unit_energy(
        spark, responses, output_path, **LAST_FOUR_WEEKS
    )


def upsert_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert fetched hourly records into the stored history, keeping one per meter and period."""
    history = collection.upsert_hourly_history(
        spark,
        read_table(spark, folder, "hourly_readings"),
        read_table(spark, folder, "api_responses"),
        new_checkpoint_path(spark, "history"),
    )
    return history.select(
        "meter_id", "start_time", "energy_import", "energy_export", "merge_action"
    )


def clean_minute_files(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw minute exports to the standard schema and UTC, and write sorted output."""
    files = read_table(spark, folder, "minute_files")
    return preparation.clean_minute_files(
        spark, files, new_checkpoint_path(spark, "clean-minutes")
    )


def raw_files_to_checked_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Resample load and signal strength from raw exports to hourly means and flag anomalies."""
    return preparation.check_raw_files(
        spark,
        read_table(spark, folder, "minute_files"),
        read_table(spark, folder, "meters"),
        read_table(spark, folder, "weather_readings"),
        new_checkpoint_path(spark, "checked-hours"),
        keep=list(CHECKED_MEASURES),
        rename=CHECKED_MEASURES,
    )
