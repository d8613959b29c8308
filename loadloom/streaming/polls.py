"""Streaming jobs for the live feed of latest-reading polls. Batches must be in arrival order."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.numbers import replace_nans_with_null
from loadloom.functions.times import instant, shift_time
from loadloom.operators.live import (
    ARRIVAL_ORDER,
    FRESHNESS_THRESHOLD,
    drop_stale_polls,
    live_measures,
)
from loadloom.operators.selection import filter_trailing_period
from loadloom.plans.workspace import materialize
from loadloom.schemas import POLL_MEASURES, double_columns_ddl
from loadloom.sources.versioned import AppendTable, UpsertTable
from loadloom.streaming.job import SEED_VERSION, StreamJob

_SAMPLE_MEASURES = ("sample_power", "current1", "current2", "current3")
_LAST_POLL_TYPE = "struct<polled_at: timestamp, poll_id: bigint, power: double>"
_TOTAL_MERGE_FUNCTIONS = {
    "sample_count": F.sum,
    "last_time": F.max,
    "power_sum": F.sum,
    "max_power": F.max,
    "min_power": F.min,
    "last_poll": F.max,
}


class LatestReadings(StreamJob):
    """Maintains each meter's latest reading, ignoring readings with future timestamps.

    The current time is ``now``, defaulting to the wall clock. The state is one row per meter.
    """

    feed_table = "live_polls"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, now: datetime | None = None):
        super().__init__(spark, folder)
        self.now = now
        self.latest = UpsertTable(
            spark,
            f"{folder}/latest",
            f"meter_id string, poll_id bigint, reading_time timestamp, {double_columns_ddl(POLL_MEASURES)}",
            ["meter_id"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            replace_nans_with_null(feed)
            .filter(F.col("reading_time") <= self._present())
            .groupBy("meter_id")
            .agg(
                F.max(F.struct("reading_time", *ARRIVAL_ORDER, *POLL_MEASURES)).alias(
                    "newest"
                )
            )
            .select("meter_id", "newest.*")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Materialize even if the write is skipped: Spark only commits state for an evaluated batch.
        self.latest.upsert(materialize(batch), version)

    def result(self, max_age: timedelta = FRESHNESS_THRESHOLD) -> DataFrame:
        """Return the latest readings that are no older than ``max_age``."""
        cutoff = shift_time(self._present(), -max_age)
        return self.latest.read().filter(F.col("reading_time") >= cutoff)

    def _present(self) -> Column:
        return F.current_timestamp() if self.now is None else instant(self.now)


class MonotonicSeries(StreamJob):
    """Appends a reading to its meter's series only if it is newer than the last one accepted."""

    feed_table = "live_polls"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.series = AppendTable(
            spark,
            f"{folder}/series",
            f"poll_id bigint, meter_id string, reading_time timestamp, {double_columns_ddl(_SAMPLE_MEASURES)}",
        )
        self.ends = UpsertTable(
            spark,
            f"{folder}/ends",
            "meter_id string, last_time timestamp",
            ["meter_id"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        accepted = materialize(drop_stale_polls(batch, self.ends.read(before=version)))
        self.series.append(accepted, version)
        last_times = accepted.groupBy("meter_id").agg(
            F.max("reading_time").alias("last_time")
        )
        self.ends.upsert(last_times, version)

    def result(self) -> DataFrame:
        return self.series.read()


class LiveMonitor(StreamJob):
    """Maintains running power statistics per meter over a day of history and all accepted polls."""

    feed_table = "live_polls"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = UpsertTable(
            spark,
            f"{folder}/totals",
            "meter_id string, sample_count bigint, last_time timestamp, power_sum double, "
            f"max_power double, min_power double, last_poll {_LAST_POLL_TYPE}",
            ["meter_id"],
            merges=_TOTAL_MERGE_FUNCTIONS,
        )

    def seed(self, hourly: DataFrame, end_time: datetime) -> None:
        """Initialize totals from the 24 hours up to ``end_time``; a no-op if already initialized."""
        last_day = filter_trailing_period(hourly, end_time).filter(
            F.col("energy_import").isNotNull()
        )
        totals = _aggregate_power_totals(last_day, "start_time", "energy_import")
        null_poll = F.lit(None).cast(_LAST_POLL_TYPE)
        self.totals.upsert(totals.withColumn("last_poll", null_poll), SEED_VERSION)

    def apply(self, batch: DataFrame, version: int) -> None:
        accepted = drop_stale_polls(batch, self.totals.read(before=version))
        poll = F.struct(*ARRIVAL_ORDER, live_measures()["sample_power"].alias("power"))
        last_polls = (
            batch.filter(F.col("reading_time").isNotNull())
            .groupBy("meter_id")
            .agg(F.max(poll).alias("last_poll"))
        )
        partials = _aggregate_power_totals(
            accepted, "reading_time", "sample_power"
        ).unionByName(last_polls, allowMissingColumns=True)
        self.totals.upsert(self.totals.merged(partials), version)

    def result(self) -> DataFrame:
        """Return the statistics; ``current_power`` comes from the last poll, even a stale one."""
        return self.totals.read().select(
            "meter_id",
            "sample_count",
            "last_time",
            F.col("last_poll.power").alias("current_power"),
            (F.col("power_sum") / F.col("sample_count")).alias("avg_power"),
            "max_power",
            "min_power",
            (F.col("power_sum") / 1000).alias("total_thousands"),
        )


def _aggregate_power_totals(
    samples: DataFrame, time_col: str, power_col: str
) -> DataFrame:
    return samples.groupBy("meter_id").agg(
        F.count("*").alias("sample_count"),
        F.max(time_col).alias("last_time"),
        F.sum(power_col).alias("power_sum"),
        F.max(power_col).alias("max_power"),
        F.min(power_col).alias("min_power"),
    )
