"""Table schemas and the key, time and value columns of each time series."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import nan_to_null

# Maps device field names to standard column names for the ten electrical measures.
MEASURE_NAMES = {
    "a": "active_power_w",
    "an": "active_power_neg_w",
    "rp": "reactive_power_var",
    "rn": "reactive_power_neg_var",
    "i1": "phase1_current_a",
    "i2": "phase2_current_a",
    "i3": "phase3_current_a",
    "u1": "phase1_voltage_v",
    "u2": "phase2_voltage_v",
    "u3": "phase3_voltage_v",
}
MEASURES = tuple(MEASURE_NAMES.values())
MINUTE_COLUMNS = ("meter_id", "timestamp_utc", *MEASURES)
POLL_MEASURES = ("a", "i1", "i2", "i3")

# Maps API field names to standard column names for the numeric fields of hourly register records.
REGISTER_NAMES = {
    "duration": "duration_s",
    "startMeasureImport": "start_measure_import",
    "endMeasureImport": "end_measure_import",
    "startMeasureExport": "start_measure_export",
    "endMeasureExport": "end_measure_export",
    "import": "energy_import",
    "export": "energy_export",
}
HOURLY_COLUMNS = ("meter_id", "start_time", "end_time", *REGISTER_NAMES.values())

# Sentinel meter ID for fleet-wide report rows and models.
FLEET_ID = "*"


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares each of ``columns`` as a double."""
    return ", ".join(f"`{name}` double" for name in columns)


TABLE_SCHEMAS = {
    "meters": "meter_id string, meter_name string, station_id string, collect_from timestamp",
    "minute_readings": f"meter_id string, timestamp_utc timestamp, {double_columns_ddl(MEASURES)}",
    "hourly_readings": (
        "meter_id string, start_time timestamp, end_time timestamp, "
        + double_columns_ddl(REGISTER_NAMES.values())
    ),
    "live_polls": (
        "poll_id bigint, polled_at timestamp, meter_id string, reading_time timestamp, "
        + double_columns_ddl(POLL_MEASURES)
    ),
    "weather_readings": (
        "observation_id bigint, station_id string, observed_at timestamp, air_temperature double"
    ),
    "minute_files": "file_id bigint, file_name string, file_text string",
    "api_responses": (
        "response_id bigint, feed string, source_key string, range_start timestamp, "
        "range_end timestamp, fetched_at timestamp, http_status int, payload string"
    ),
    "unit_listings": (
        "parent_id string, list_position int, unit_id string, unit_name string, "
        "links struct<drilldown: struct<href: string>>, "
        "datasources array<struct<label: string, links: struct<data: struct<href: string>>, "
        "available_data: struct<date_from: string, date_to: string>>>"
    ),
    "catalog_files": "catalog_id bigint, file_name string, file_bytes binary",
    "unit_energy": "series_url string, start_local timestamp_ntz, energy double",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all of ``required_cols``."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"input lacks {missing_cols}; its columns are {actual_cols}"
        )


@dataclass(frozen=True)
class SeriesColumns:
    """The key, time and value column names of a table containing multiple time series.

    The key must not be null; the time and value columns are nullable.
    """

    key: str
    time: str
    value: str

    @property
    def names(self) -> tuple[str, str, str]:
        """The key, time and value column names."""
        return self.key, self.time, self.value

    def points(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select these columns and ``extra_cols``, drop null times and set NaN values to null."""
        require_columns(df, [*self.names, *extra_cols])
        return df.filter(F.col(self.time).isNotNull()).select(
            self.key, self.time, nan_to_null(self.value).alias(self.value), *extra_cols
        )


MINUTE_POWER = SeriesColumns("meter_id", "timestamp_utc", "active_power_w")
HOURLY_LOAD = SeriesColumns("meter_id", "start_time", "energy_import")
STATION_TEMPERATURE = SeriesColumns("station_id", "observed_at", "air_temperature")
UNIT_ENERGY = SeriesColumns("series_url", "start_local", "energy")
