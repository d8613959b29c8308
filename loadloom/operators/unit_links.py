"""Extract series links from each unit's ``datasources`` and join them to energy readings."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import nan_to_null
from loadloom.functions.text import to_absolute_url, parse_instant
from loadloom.functions.times import DAY, floor_div, to_micros, wall_clock
from loadloom.plans.ordered import with_row_number
from loadloom.plans.skew import lookup_join

# Measurement types that the building service uses as series labels.
DATA_TYPES = (
    "Energy",
    "Temperature",
    "Volume water",
    "Co2",
    "Heating degree",
    "Cost",
    "Peak High",
    "Zone Cost",
)
RANGE_FIELDS = ("data_link", "date_from", "date_to", "duration_days")
# Norwegian for solar panels, as it appears in unit names.
SOLAR_KEYWORD = "solceller"

_UNIT_COLUMNS = ["root_id", "unit_id", "unit_name"]


def energy_links(units: DataFrame, base_url: str) -> DataFrame:
    """Return the link of each unit's last ``energy`` source (case-insensitive), or ``''``."""
    return units.select(
        *_UNIT_COLUMNS,
        _link(_last_matching_source("(?i)energy"), base_url).alias("energy_link"),
    )


def link_matrix(units: DataFrame, base_url: str) -> DataFrame:
    """Return one link column per data type for each unit. Labels must match exactly."""

    def build_link_column(data_type: str) -> Column:
        source = _last_matching_source(re.escape(data_type))
        return _link(source, base_url).alias(f"{_column_prefix(data_type)}_link")

    return units.select(*_UNIT_COLUMNS, *map(build_link_column, DATA_TYPES))


def data_ranges(units: DataFrame, base_url: str) -> DataFrame:
    """Return one row per unit and data type with its link and available date range.

    Label matching ignores case and surrounding whitespace.
    """
    source = F.col("source")
    duration = F.unix_micros(parse_instant("date_to")) - F.unix_micros(
        parse_instant("date_from")
    )
    matches = [
        F.struct(
            F.lit(data_type).alias("data_type"),
            _last_matching_source(rf"(?iU)\s*{re.escape(data_type)}\s*").alias(
                "source"
            ),
        )
        for data_type in DATA_TYPES
    ]
    return (
        units.select(*_UNIT_COLUMNS, F.inline(F.array(*matches)))
        .select(
            "root_id",
            "unit_id",
            "data_type",
            "unit_name",
            _link(source, base_url).alias("data_link"),
            F.coalesce(source["available_data"]["date_from"], F.lit("")).alias(
                "date_from"
            ),
            F.coalesce(source["available_data"]["date_to"], F.lit("")).alias("date_to"),
        )
        .withColumn("duration_days", floor_div(duration, to_micros(DAY)).cast("int"))
    )


def pivot_data_ranges(ranges: DataFrame) -> DataFrame:
    """Pivot :func:`data_ranges` to one row per unit, with four columns per data type."""
    return ranges.groupBy(*_UNIT_COLUMNS).agg(
        *[
            F.max(F.when(F.col("data_type") == data_type, F.col(field))).alias(
                f"{_column_prefix(data_type)}_{field}"
            )
            for data_type in DATA_TYPES
            for field in RANGE_FIELDS
        ]
    )


def with_energy_readings(units: DataFrame, energy: DataFrame) -> DataFrame:
    """Join units to their energy readings on ``series_url``."""
    linked_units = units.filter(F.col("series_url") != "")
    return lookup_join(energy, linked_units, ["series_url"], "inner").select(
        *units.columns, "start_local", "energy"
    )


def with_yearly_usage(units: DataFrame, energy: DataFrame, now: datetime) -> DataFrame:
    """Add ``total_usage``: energy per ``energy_link`` since one calendar year before ``now``."""
    totals = (
        energy.filter(
            F.col("start_local") >= wall_clock(now) - F.expr("INTERVAL 1 YEAR")
        )
        .filter(F.col("series_url") != "")
        .groupBy(F.col("series_url").alias("energy_link"))
        .agg(F.sum(nan_to_null("energy")).alias("total_usage"))
    )
    return lookup_join(units, totals, ["energy_link"]).fillna(0.0, ["total_usage"])


def with_usage_groups(
    usage: DataFrame, top_n: int = 5, keyword: str = SOLAR_KEYWORD
) -> DataFrame:
    """Rank each building's units by usage and label the ``top_n`` and solar units as priority."""
    order = [F.round("total_usage", 4).desc(), "unit_id"]
    is_solar = F.coalesce(
        F.col("unit_name").rlike(f"(?iu){re.escape(keyword)}"), F.lit(False)
    )
    is_priority = (F.col("usage_rank") <= top_n) | is_solar
    return with_row_number(usage, ["root_id"], order, "usage_rank").withColumns(
        {
            "usage_rank": F.col("usage_rank").cast("int"),
            "is_solar": is_solar,
            "unit_group": F.when(is_priority, "priority").otherwise("other"),
        }
    )


def _last_matching_source(label_pattern: str) -> Column:
    matches = F.filter(
        "datasources", lambda source: source["label"].rlike(rf"\A{label_pattern}\z")
    )
    return F.try_element_at(matches, F.lit(-1))


def _link(source: Column, base_url: str) -> Column:
    return to_absolute_url(source["links"]["data"]["href"], base_url)


def _column_prefix(data_type: str) -> str:
    return data_type.lower().replace(" ", "_")
