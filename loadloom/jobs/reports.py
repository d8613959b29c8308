"""Data quality and load reports for meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators import load_reports
from loadloom.operators.coverage import meter_inventory, store_overview
from loadloom.operators.profiles import fleet_patterns
from loadloom.operators.quality import anomaly_samples, quality_summary
from loadloom.operators.resampling import to_hourly
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, MINUTE_POWER, SeriesColumns
from loadloom.sources.delimited import csv_input, write_csv
from loadloom.sources.exports import hourly_input, minute_input
from loadloom.sources.tables import Input


def quality_report(
    spark: SparkSession,
    readings: Input,
    output: str,
    *,
    meter_column: str = MINUTE_POWER.key,
    time_column: str = MINUTE_POWER.time,
    power_column: str = MINUTE_POWER.value,
    sep: str = ";",
) -> DataFrame:
    """Resample readings to hourly records and write a quality ``summary`` and anomaly ``samples``.

    If ``meter_column`` is empty, all readings are treated as a single series.
    """
    series = SeriesColumns(meter_column or MINUTE_POWER.key, time_column, power_column)
    schema = (
        f"`{series.key}` string, `{time_column}` timestamp, `{power_column}` double"
    )
    required = series.names if meter_column else [time_column, power_column]
    readings = csv_input(spark, readings, schema, sep=sep, required=required)
    if not meter_column:
        readings = readings.withColumn(series.key, F.lit("all"))
    hourly_df = materialize(to_hourly(readings, series))
    summary = quality_summary(hourly_df, series)
    write_csv(summary, f"{output}/summary")
    write_csv(anomaly_samples(hourly_df, series=series), f"{output}/samples")
    return summary


def dataset_overview(
    spark: SparkSession, minute: Input, hourly: Input, output: str
) -> DataFrame:
    """Write the minute and hourly meter inventories and return one summary row per dataset."""

    def summarize(
        dataset: str, readings: DataFrame, series: SeriesColumns
    ) -> DataFrame:
        inventory = materialize(meter_inventory(readings, series))
        write_csv(inventory, f"{output}/{dataset}_meters")
        return store_overview(inventory).select(F.lit(dataset).alias("dataset"), "*")

    return summarize(
        "minute_readings", minute_input(spark, minute), MINUTE_POWER
    ).unionByName(
        summarize("hourly_readings", hourly_input(spark, hourly), HOURLY_LOAD)
    )


def meter_load_report(spark: SparkSession, readings: Input, output: str) -> DataFrame:
    """Write a load summary for each meter; use :func:`read_meter_summary` to look one up.

    The summaries are stored as Parquet sorted by meter, so a lookup reads a single row group.
    One file per meter would create millions of files, and ids that differ only in case would clash.
    """
    report = materialize(load_reports.meter_load_report(minute_input(spark, readings)))
    report.orderBy("meter_id").write.parquet(f"{output}/summaries")
    return report


def read_meter_summary(spark: SparkSession, output: str, meter_id: str) -> DataFrame:
    """Read one meter's row from the output of :func:`meter_load_report`."""
    return spark.read.parquet(f"{output}/summaries").filter(
        F.col("meter_id") == meter_id
    )


def fleet_load_report(spark: SparkSession, readings: Input) -> DataFrame:
    """Return a single-row load report aggregated over all readings.

    Only time and active power are required. Readings without a meter column form a single series.
    """
    readings = minute_input(spark, readings, [MINUTE_POWER.time, MINUTE_POWER.value])
    defaults = {
        "meter_id": F.lit(""),
        load_reports.REACTIVE_POWER: F.lit(None).cast("double"),
    }
    missing = {
        name: default
        for name, default in defaults.items()
        if name not in readings.columns
    }
    return load_reports.fleet_load_report(readings.withColumns(missing))


def fleet_load_patterns(spark: SparkSession, readings: Input, output: str) -> DataFrame:
    """Summarize the fleet-wide load by date and hour.

    Writes ``hours``, ``daily_peaks``, ``peak_hour_distribution`` and ``daytype_profile``.
    """
    patterns = fleet_patterns(minute_input(spark, readings))
    for name, table in patterns._asdict().items():
        write_csv(table, f"{output}/{name}")
    return patterns.by_date_and_hour()
