"""Enrich readings with the air temperature from each meter's weather station.

Every variant builds a small lookup table and adds it with an equi-join. The readings are never
sorted, and are not shuffled as long as the meters and the lookup are small enough to broadcast.
Any existing temperature column is replaced.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import replace_nans_with_null
from loadloom.functions.times import HOUR, floor_time, shift_time
from loadloom.operators.resampling import resample, slot_means
from loadloom.plans.ordered import with_preceding_max
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import (
    HOURLY_LOAD,
    MINUTE_POWER,
    STATION_TEMPERATURE,
    require_columns,
)

# Internal join key, so that any existing ``station_id`` column in the readings is preserved.
_STATION = "_station"


def assign_single_station(
    readings: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``meters`` and ``weather`` tables that map all meters to one temperature series."""
    station = F.lit("the station").alias("station_id")
    meters = readings.select("meter_id").distinct().select("meter_id", station)
    return materialize(meters), materialize(
        weather.drop("station_id").select(station, "*")
    )


def hourly_temperatures(weather: DataFrame) -> DataFrame:
    """Resample each station's temperatures to hourly means, from its first hour to its last."""
    return resample(weather, HOUR, STATION_TEMPERATURE).select(
        "station_id", F.col("slot_start").alias("weather_hour"), "air_temperature"
    )


def with_hourly_temperature(
    readings: DataFrame,
    meters: DataFrame,
    weather: DataFrame,
    time: str = MINUTE_POWER.time,
) -> DataFrame:
    """Add the latest :func:`hourly_temperatures` row at or before each reading, regardless of age.

    Adds ``weather_hour`` and ``air_temperature``; the temperature is null for hours with no value.
    """
    require_columns(readings, ["meter_id", time])
    readings = readings.drop("weather_hour", "air_temperature")
    hourly_means = slot_means(
        weather, HOUR, ["air_temperature"], STATION_TEMPERATURE
    ).select(_station(), F.col("slot_start").alias("weather_hour"), "air_temperature")
    hour_bounds = hourly_means.groupBy(_STATION).agg(
        F.min("weather_hour").alias("_first"), F.max("weather_hour").alias("_last")
    )
    stations = meters.select("meter_id", _station()).join(hour_bounds, _STATION)
    # The hourly grid has no gaps, so the matching hour can be derived from its bounds alone.
    hour = F.when(
        F.col(time) >= F.col("_first"), F.least(floor_time(time, HOUR), "_last")
    )
    readings_with_station = lookup_join(
        replace_nans_with_null(readings), stations, ["meter_id"]
    )
    return lookup_join(
        readings_with_station.withColumn("weather_hour", hour),
        hourly_means,
        [_STATION, "weather_hour"],
    ).select(*readings.columns, "weather_hour", "air_temperature")


def with_latest_temperature(
    readings: DataFrame,
    meters: DataFrame,
    weather: DataFrame,
    time: str = HOURLY_LOAD.time,
    *,
    precedence: Sequence[str] = ("observation_id",),
    tolerance: timedelta | None = None,
) -> DataFrame:
    """As-of join: add the latest observation at or before each reading.

    Adds ``observed_at`` and ``air_temperature``. If set, ``tolerance`` limits the age of the
    observation. Timestamp ties are broken by the greatest ``precedence`` values, even if the
    selected observation's temperature is null.

    The match is computed once per station and distinct reading time, as a running maximum over the
    union of those times and the observations.
    """
    require_columns(readings, ["meter_id", time])
    readings_with_station = _with_station(
        readings.drop("observed_at", "air_temperature"), meters
    )
    join_keys = [_STATION, time]
    observations = STATION_TEMPERATURE.points(weather, *precedence).select(
        _station(),
        F.col("observed_at").alias(time),
        F.struct("observed_at", *precedence, "air_temperature").alias("observation"),
    )
    timeline = (
        readings_with_station.select(*join_keys, F.lit(True).alias("is_asked"))
        .dropna()
        .distinct()
        .unionByName(observations, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max("observation").alias("observation"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    matches = (
        with_preceding_max(timeline, [_STATION], [time], "observation", "earlier")
        .filter("is_asked")
        .withColumn("latest", F.coalesce("observation", "earlier"))
        .select(*join_keys, "latest.observed_at", "latest.air_temperature")
    )
    if tolerance is not None:
        matches = matches.filter(F.col(time) <= shift_time("observed_at", tolerance))
    return lookup_join(readings_with_station, matches, join_keys).drop(_STATION)


def with_temperature_on_the_hour(
    readings: DataFrame,
    meters: DataFrame,
    weather: DataFrame,
    time: str = HOURLY_LOAD.time,
) -> DataFrame:
    """Left-join each reading to every observation made exactly at the start of its hour.

    Adds ``hour_start``, ``observation_id`` and ``air_temperature``. Duplicate observations produce
    one row each; unmatched readings are kept with nulls.
    """
    readings = readings.drop("hour_start", "observation_id", "air_temperature")
    observations = (
        STATION_TEMPERATURE.points(weather, "observation_id")
        .filter(F.col("observed_at") == floor_time("observed_at", HOUR))
        .withColumnsRenamed({"station_id": _STATION, "observed_at": "hour_start"})
    )
    keyed_readings = _with_station(readings, meters).withColumn(
        "hour_start", floor_time(time, HOUR)
    )
    return lookup_join(keyed_readings, observations, [_STATION, "hour_start"]).select(
        *readings.columns, "hour_start", "observation_id", "air_temperature"
    )


def _station() -> Column:
    return F.col("station_id").alias(_STATION)


def _with_station(readings: DataFrame, meters: DataFrame) -> DataFrame:
    stations = meters.select("meter_id", _station())
    return lookup_join(replace_nans_with_null(readings), stations, ["meter_id"])
