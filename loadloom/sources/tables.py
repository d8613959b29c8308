"""Read and append to stored Parquet tables using their declared schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import utc_date
from loadloom.plans.skew import sort_with_salting
from loadloom.schemas import (
    HOURLY_LOAD,
    MINUTE_POWER,
    STATION_TEMPERATURE,
    TABLE_SCHEMAS,
    UNIT_ENERGY,
    require_columns,
)

Input = DataFrame | str

# The time series tables, and the column by which :func:`append_to_table` partitions them.
READING_TABLES = {
    "minute_readings": MINUTE_POWER,
    "hourly_readings": HOURLY_LOAD,
    "weather_readings": STATION_TEMPERATURE,
    "unit_energy": UNIT_ENERGY,
}
PARTITION_COLUMN = "partition_date"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``base_dir``; see :func:`parquet_input`."""
    return parquet_input(spark, table_path(base_dir, name), name, dates)


def parquet_input(
    spark: SparkSession,
    source: Input,
    name: str,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a Parquet path with the schema of table ``name``, or return a DataFrame unchanged.

    ``dates`` is an inclusive date range used for partition pruning. Unpartitioned tables are not
    filtered and return all their rows.
    """
    if isinstance(source, DataFrame):
        return source
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(source)
    if dates is not None and PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(PARTITION_COLUMN).between(*dates))
    return df.drop(PARTITION_COLUMN)


def append_to_table(df: DataFrame, base_dir: str, name: str) -> None:
    """Append rows to one of the :data:`READING_TABLES`, filling missing columns with null.

    Rows are partitioned by date and sorted by key and time within each partition. This enables data
    skipping on date and key, and lets aggregations by key do nearly all their work map-side.
    """
    series = READING_TABLES[name]
    require_columns(df, series.names)
    template_df = empty_table(df.sparkSession, TABLE_SCHEMAS[name])
    aligned_df = template_df.unionByName(df, allowMissingColumns=True).to(
        template_df.schema
    )
    partition_date = (
        F.to_date(series.time) if series is UNIT_ENERGY else utc_date(series.time)
    )
    sorted_df = sort_with_salting(
        aligned_df.withColumn(PARTITION_COLUMN, partition_date),
        [series.key, series.time],
        [PARTITION_COLUMN],
    )
    sorted_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(
        table_path(base_dir, name)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)
