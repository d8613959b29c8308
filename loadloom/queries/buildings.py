"""Queries on metered building units: hierarchies, links, usage and variability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.jobs import buildings, catalogued_units
from loadloom.operators import cadence, unit_tree, variability
from loadloom.operators.selection import last_complete_week
from loadloom.plans.workspace import new_checkpoint_path, materialize
from loadloom.queries.parameters import (
    BASE_URL,
    EXPORTED_UNIT_NAMES,
    LAST_CALENDAR_YEAR,
    LAST_FOUR_WEEKS,
    LAST_TWELVE_MONTHS,
    NOW,
)
from loadloom.sources.catalogs import parse_catalogs
from loadloom.sources.tables import read_table, table_path


def unit_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """List each building's descendant units in depth-first order, following links to any depth."""
    return unit_tree.unit_descendants(_read_listings(spark, folder))


def unit_energy_links(spark: SparkSession, folder: str) -> DataFrame:
    """Export each building's distinct units with their energy series URLs."""
    output_path = new_checkpoint_path(spark, "energy-links")
    return buildings.export_energy_links(
        spark, _read_listings(spark, folder), output_path, base_url=BASE_URL
    )


def unit_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export each building's units with one link column per measurement type."""
    output_path = new_checkpoint_path(spark, "link-matrix")
    return buildings.export_link_matrix(
        spark, _read_listings(spark, folder), output_path, base_url=BASE_URL
    )


def unit_data_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Export the link and available time range for each unit and measurement type."""
    output_path = new_checkpoint_path(spark, "data-ranges")
    return buildings.export_data_ranges(
        spark, _read_listings(spark, folder), output_path, base_url=BASE_URL
    )


def unit_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each building's units by annual energy usage, flagging the top five and solar units."""
    report = buildings.unit_usage_report(
        spark,
        _read_listings(spark, folder),
        _energy_path(folder),
        new_checkpoint_path(spark, "unit-usage"),
        base_url=BASE_URL,
        now=NOW,
    )
    return report.select(
        "root_id",
        "unit_id",
        "unit_name",
        "total_usage",
        "usage_rank",
        "is_solar",
        "unit_group",
    )


def building_year_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last calendar year's energy series for each building's units in long format."""
    listings = _read_listings(spark, folder)
    energy_path = _energy_path(folder)
    return buildings.building_series(
        spark, listings, energy_path, base_url=BASE_URL, **LAST_CALENDAR_YEAR
    )


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the manually maintained catalogs and keep the units that have an energy endpoint."""
    catalogs = _read_catalogs(spark, folder)
    output_path = new_checkpoint_path(spark, "catalogs")
    return catalogued_units.validate_catalogs(
        spark, catalogs, output_path, base_url=BASE_URL
    )


def weekly_unit_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and export each catalogued unit's variability for the last complete week."""
    return catalogued_units.unit_variability(
        spark,
        _read_catalogs(spark, folder),
        _energy_path(folder),
        new_checkpoint_path(spark, "weekly-variability"),
        base_url=BASE_URL,
        today=NOW.date(),
    )


def unit_rolling_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Export rolling seven-day variability for each catalogued unit with a regular cadence."""
    return catalogued_units.unit_rolling_variability(
        spark,
        _read_catalogs(spark, folder),
        _energy_path(folder),
        new_checkpoint_path(spark, "rolling-variability"),
        base_url=BASE_URL,
        **LAST_FOUR_WEEKS,
    )


def top_variable_units(spark: SparkSession, folder: str) -> DataFrame:
    """Rank unit names by their maximum weekly and rolling coefficients of variation."""
    units = materialize(parse_catalogs(_read_catalogs(spark, folder), BASE_URL).units)
    week_energy = buildings.read_energy_in_period(
        spark, _energy_path(folder), *last_complete_week(NOW)
    )
    month_energy = buildings.read_energy_in_period(
        spark, _energy_path(folder), **LAST_FOUR_WEEKS
    )
    static_stats = variability.unit_variability(units, week_energy)
    rolling_stats = variability.unit_rolling_variability(
        units, month_energy, cadence.infer_cadence(month_energy)
    )

    def build_ranking(name: str, stats: DataFrame, cv_column: str) -> DataFrame:
        top_names = variability.most_variable_names(stats, cv_column)
        return top_names.select(F.lit(name).alias("ranking"), "*")

    return build_ranking("static", static_stats, "coeff_var").unionByName(
        build_ranking("rolling", rolling_stats, "rolling_coeff_var")
    )


def per_unit_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a year of raw readings for the configured unit names, one CSV output per unit."""
    return catalogued_units.export_named_units(
        spark,
        _read_catalogs(spark, folder),
        _energy_path(folder),
        new_checkpoint_path(spark, "unit-export"),
        base_url=BASE_URL,
        names=EXPORTED_UNIT_NAMES,
        **LAST_TWELVE_MONTHS,
    )


def rolling_variability_28d(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' 28-day rolling mean, standard deviation and coefficient of variation."""
    return variability.rolling_variability(read_table(spark, folder, "unit_energy"))


def infer_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Infer whether each energy series is regularly sampled, and at what interval."""
    return cadence.infer_cadence(read_table(spark, folder, "unit_energy"))


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unit_listings")


def _read_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_files")


def _energy_path(folder: str) -> str:
    return table_path(folder, "unit_energy")
