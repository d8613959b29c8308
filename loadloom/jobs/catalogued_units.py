"""Jobs that analyze the units listed in manually maintained catalogs.

Each job also writes the catalog's ``rejected_files`` and its ``units_without_endpoint``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.jobs.buildings import read_energy_in_period
from loadloom.operators import variability
from loadloom.operators.cadence import infer_cadence
from loadloom.operators.selection import last_complete_week
from loadloom.operators.unit_links import with_energy_readings
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.sources.catalogs import catalog_input, parse_catalogs
from loadloom.sources.delimited import write_csv
from loadloom.sources.tables import Input


def validate_catalogs(
    spark: SparkSession,
    catalogs: Input,
    output: str,
    *,
    base_url: str,
    data_type: str = "Energy",
) -> DataFrame:
    """Parse catalogs, report invalid files and units, and return the units with an endpoint."""
    catalog = parse_catalogs(catalog_input(spark, catalogs), base_url, data_type)
    write_csv(catalog.rejected_files, f"{output}/rejected_files")
    write_csv(catalog.units_without_endpoint, f"{output}/units_without_endpoint")
    return materialize(catalog.units)


def unit_variability(
    spark: SparkSession,
    catalogs: Input,
    energy: Input,
    output: str,
    *,
    base_url: str,
    data_type: str = "Energy",
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Write each unit's ``variability`` over a period, and the ``units_without_values``.

    The period runs from ``start`` up to ``end``, or is the last complete week before ``today``.
    """
    if today is not None and start is None and end is None:
        start, end = last_complete_week(today)
    elif today is not None or start is None or end is None:
        raise ValueError("give either start and end, or today")
    units = validate_catalogs(
        spark, catalogs, output, base_url=base_url, data_type=data_type
    )
    readings = read_energy_in_period(spark, energy, start, end)
    stats = materialize(variability.unit_variability(units, readings))
    has_values = F.col("mean_energy").isNotNull()
    write_csv(
        stats.filter(~has_values).select(*units.columns),
        f"{output}/units_without_values",
    )
    result = stats.filter(has_values).drop("series_url")
    write_csv(result, f"{output}/variability")
    return result


def unit_rolling_variability(
    spark: SparkSession,
    catalogs: Input,
    energy: Input,
    output: str,
    *,
    base_url: str,
    start: date,
    end: date,
    window_days: float = 7,
    data_type: str = "Energy",
) -> DataFrame:
    """Write the rolling ``variability`` of regularly sampled units, and the ``irregular_units``."""
    units = validate_catalogs(
        spark, catalogs, output, base_url=base_url, data_type=data_type
    )
    readings = read_energy_in_period(spark, energy, start, end)
    cadences = materialize(infer_cadence(readings))
    irregular = cadences.filter(~F.col("is_regular")).select(
        "series_url", "point_count"
    )
    write_csv(
        lookup_join(units, irregular, ["series_url"], "inner"),
        f"{output}/irregular_units",
    )
    window = timedelta(days=window_days)
    result = materialize(
        variability.unit_rolling_variability(units, readings, cadences, window)
    )
    write_csv(result, f"{output}/variability")
    return result


def export_named_units(
    spark: SparkSession,
    catalogs: Input,
    energy: Input,
    output: str,
    *,
    base_url: str,
    names: list[str],
    start: date,
    end: date,
) -> DataFrame:
    """Write the raw readings of the units with the given names, one CSV folder per unit."""
    units = validate_catalogs(spark, catalogs, output, base_url=base_url)
    safe_name = F.translate("unit_name", " /", "__")
    export_name = F.format_string(
        "%s_%s_energy.csv", F.ifnull("unit_id", F.lit("nan")), safe_name
    )
    selected = (
        units.filter(F.col("unit_name").isin(names))
        .select(export_name.alias("export_name"), "unit_id", "unit_name", "series_url")
        .distinct()
    )
    readings = with_energy_readings(
        selected, read_energy_in_period(spark, energy, start, end)
    )
    write_csv(
        readings.selectExpr("export_name", "start_local AS `Time`", "energy AS Energy"),
        f"{output}/units",
        sort_by=["Time"],
        folder_per=["export_name"],
    )
    return readings
