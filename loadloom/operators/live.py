"""Normalize live polls and hourly history to the monitor schema: time, power and phase currents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.columns import alias_columns
from loadloom.functions.numbers import nan_to_null
from loadloom.plans.ordered import top_n_per_group, with_preceding_max
from loadloom.plans.skew import lookup_join

ARRIVAL_ORDER = ["polled_at", "poll_id"]
# Maximum age for a reading to be considered live.
FRESHNESS_THRESHOLD = timedelta(minutes=5)
PHASES = (1, 2, 3)
MILLIAMPERES_PER_AMPERE = 1000
SECONDS_PER_HOUR = 3600


def live_measures() -> dict[str, Column]:
    """Return columns for a poll's power and currents (in amperes), filling null or NaN with 0."""

    def zero_if_missing(name: str) -> Column:
        return F.coalesce(nan_to_null(name), F.lit(0.0))

    currents = {
        f"current{p}": zero_if_missing(f"i{p}") / MILLIAMPERES_PER_AMPERE
        for p in PHASES
    }
    return {"sample_power": zero_if_missing("a"), **currents}


def build_monitor_samples(hourly: DataFrame, polls: DataFrame) -> DataFrame:
    """Union the hourly and live feeds into a single table of samples.

    Hourly records have no currents, so the import register's change per second is used as a proxy
    for all three phases.
    """
    register_delta = nan_to_null(
        F.col("end_measure_import") - F.col("start_measure_import")
    )
    history = hourly.filter(F.col("start_time").isNotNull()).select(
        "meter_id",
        F.lit("hourly").alias("feed"),
        F.col("start_time").alias("sample_time"),
        nan_to_null("energy_import").alias("sample_power"),
        *[(register_delta / SECONDS_PER_HOUR).alias(f"current{p}") for p in PHASES],
    )
    live = polls.filter(F.col("reading_time").isNotNull()).select(
        "meter_id",
        F.lit("live").alias("feed"),
        F.col("reading_time").alias("sample_time"),
        *alias_columns(live_measures()),
    )
    return history.unionByName(live)


def drop_stale_polls(polls: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Drop duplicate and out-of-order polls and return the rest as samples.

    ``watermarks`` holds each meter's ``last_time`` from earlier polls. A poll is accepted only if
    its reading is newer than all earlier arrivals. The last accepted reading is always the latest
    seen, so a running maximum avoids iterating over each meter's polls.
    """
    deduplicated = top_n_per_group(
        polls.filter(F.col("reading_time").isNotNull()),
        ["meter_id", "reading_time"],
        ARRIVAL_ORDER,
        1,
        "_rank",
    )
    joined = lookup_join(
        with_preceding_max(
            deduplicated, ["meter_id"], ARRIVAL_ORDER, "reading_time", "_newest"
        ),
        watermarks.select("meter_id", "last_time"),
        ["meter_id"],
    )
    watermark = F.greatest("_newest", "last_time")
    return joined.filter(
        watermark.isNull() | (F.col("reading_time") > watermark)
    ).select("poll_id", "meter_id", "reading_time", *alias_columns(live_measures()))
