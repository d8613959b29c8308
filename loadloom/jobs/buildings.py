"""Jobs that crawl buildings and export their units. ``roots`` defaults to all buildings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.times import as_datetime
from loadloom.operators import unit_links
from loadloom.operators.selection import slice_readings
from loadloom.operators.unit_tree import distinct_units
from loadloom.plans.workspace import materialize
from loadloom.schemas import UNIT_ENERGY
from loadloom.sources.delimited import write_csv
from loadloom.sources.tables import Input, parquet_input

Roots = list[str] | None


def export_energy_links(
    spark: SparkSession,
    listings: Input,
    output: str,
    *,
    base_url: str,
    roots: Roots = None,
) -> DataFrame:
    """Write each building's distinct units with the URL of their energy series."""
    links = materialize(
        unit_links.energy_links(_read_crawled_units(spark, listings, roots), base_url)
    )
    write_csv(links, output, sep=";")
    return links


def export_link_matrix(
    spark: SparkSession,
    listings: Input,
    output: str,
    *,
    base_url: str,
    roots: Roots = None,
) -> DataFrame:
    """Write each building's distinct units with one link column per measurement type."""
    matrix = materialize(
        unit_links.link_matrix(_read_crawled_units(spark, listings, roots), base_url)
    )
    write_csv(matrix, output, sep=";")
    return matrix


def export_data_ranges(
    spark: SparkSession,
    listings: Input,
    output: str,
    *,
    base_url: str,
    roots: Roots = None,
) -> DataFrame:
    """Write one row per unit with the link and available date range of each measurement type."""
    ranges = materialize(
        unit_links.data_ranges(_read_crawled_units(spark, listings, roots), base_url)
    )
    write_csv(unit_links.pivot_data_ranges(ranges), output, sep=";")
    return ranges


def unit_usage_report(
    spark: SparkSession,
    listings: Input,
    energy: Input,
    output: str,
    *,
    base_url: str,
    now: datetime,
    roots: Roots = None,
) -> DataFrame:
    """Write each unit's links, its usage in the last year, and its rank within its building."""
    matrix = unit_links.link_matrix(
        _read_crawled_units(spark, listings, roots), base_url
    )
    usage = unit_links.with_yearly_usage(
        matrix, parquet_input(spark, energy, "unit_energy"), now
    )
    report = materialize(unit_links.with_usage_groups(usage))
    write_csv(report, output, sep=";")
    return report


def building_series(
    spark: SparkSession,
    listings: Input,
    energy: Input,
    *,
    base_url: str,
    start: date,
    end: date,
    roots: Roots = None,
    output: str | None = None,
) -> DataFrame:
    """Return all units' energy readings from ``start`` up to ``end``.

    If ``output`` is set, the result is also written there as Parquet.
    """
    links = unit_links.energy_links(
        _read_crawled_units(spark, listings, roots), base_url
    )
    series = unit_links.with_energy_readings(
        links.withColumnRenamed("energy_link", "series_url"),
        read_energy_in_period(spark, energy, start, end),
    ).drop("series_url")
    if output is not None:
        series.write.parquet(output)
    return series


def read_energy_in_period(
    spark: SparkSession, energy: Input, start: date, end: date
) -> DataFrame:
    """Read unit energy readings from ``start`` up to ``end``, pruning partitions by date."""
    date_range = as_datetime(start).date(), as_datetime(end).date()
    readings = parquet_input(spark, energy, "unit_energy", date_range)
    return slice_readings(readings, UNIT_ENERGY, start=start, end=end)


def _read_crawled_units(
    spark: SparkSession, listings: Input, roots: Roots
) -> DataFrame:
    return distinct_units(parquet_input(spark, listings, "unit_listings"), roots)
