"""Produce the live feed by polling every meter on a schedule and logging the results."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.times import (
    SECOND,
    instant,
    to_micros,
    shift_time,
    ceil_slot,
    floor_slot,
    slot_start,
)
from loadloom.plans.skew import explode_range
from loadloom.plans.workspace import materialize
from loadloom.schemas import POLL_MEASURES, double_columns_ddl
from loadloom.sources.polls import POLL_RESULT_COLUMNS, POLL_KEYS, PollSource
from loadloom.sources.tables import Input, parquet_input
from loadloom.sources.versioned import AppendTable, UpsertTable
from loadloom.streaming.job import StreamJob

_POLL_RESULT_SCHEMA = f"reading_time timestamp, {double_columns_ddl(POLL_MEASURES)}"
_RUN_SCHEMA = (
    "meter_id string, first_poll timestamp, last_poll timestamp, poll_count bigint, "
    + _POLL_RESULT_SCHEMA
)
_WORD_BITS = 64


def generate_ticks(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Generate one ``tick`` per second from ``start`` to ``end`` inclusive, to replay a poller."""
    elapsed = F.col("id") * to_micros(SECOND)
    tick = F.timestamp_micros(F.unix_micros(instant(start)) + elapsed).alias("tick")
    return spark.range((end - start) // SECOND + 1).select(tick)


class MeterPoller(StreamJob):
    """Polls all ``meters`` at every multiple of ``period``, driven by a feed of clock ticks.

    Responses are written to ``polls`` before processing, so a retried batch reuses them instead of
    polling again. The log is run-length encoded: one row per *run* of consecutive polls returning
    the same reading, or no reading. If ``meters`` is a path, it is reloaded for every batch.
    """

    feed_table = "ticks"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: Input,
        source: PollSource,
        period: timedelta = SECOND,
    ):
        if period <= timedelta(0):
            raise ValueError("the polling period must be positive")
        super().__init__(spark, folder)
        self.meters = meters
        self.source = source
        self.period = self.default_interval = period
        self.polls = AppendTable(
            spark,
            f"{folder}/polls",
            f"meter_id string, polled_at timestamp, {_POLL_RESULT_SCHEMA}, error string",
        )
        self.ended_runs = AppendTable(spark, f"{folder}/ended_runs", _RUN_SCHEMA)
        self.open_runs = UpsertTable(
            spark, f"{folder}/open_runs", _RUN_SCHEMA, ["meter_id"]
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        prev_open_runs = materialize(self.open_runs.read(version))
        slots = self._due_slots(batch, prev_open_runs)
        if not slots:
            return
        first, last = (F.lit(slot).cast("long") for slot in (slots[0], slots[-1]))
        if version >= self.polls.next_version():
            meters = (
                parquet_input(self.spark, self.meters, "meters")
                .select("meter_id")
                .distinct()
            )
            meter_slots = explode_range(meters, "slot", first, last)
            requests = meter_slots.withColumn(
                "polled_at", slot_start("slot", self.period)
            )
            self.polls.append(self.source(requests.select(*POLL_KEYS)), version)

        runs = materialize(
            _extend_runs(prev_open_runs, self.polls.added_since(version), self.period)
        )
        is_open = F.col("last_poll") == slot_start(last, self.period)
        self.ended_runs.append(runs.filter(~is_open), version)
        self.open_runs.upsert(runs.filter(is_open), version, retired=prev_open_runs)

    def result(self) -> DataFrame:
        """Return all runs, both ended and open."""
        return self.ended_runs.read(self.open_runs.next_version()).union(
            self.open_runs.read()
        )

    def failures(self) -> DataFrame:
        """Return the failed polls with their ``error``."""
        return self.polls.read().dropna(subset="error").select(*POLL_KEYS, "error")

    def live_polls(self) -> DataFrame:
        """Return all polls in the ``live_polls`` schema consumed by the monitoring jobs."""
        poll_id = F.xxhash64(*POLL_KEYS).alias("poll_id")
        return self.polls.read().select(
            poll_id, "polled_at", "meter_id", *POLL_RESULT_COLUMNS
        )

    def _due_slots(self, ticks: DataFrame, prev_open_runs: DataFrame) -> range:
        """Return the slots after the last poll (or from the first tick) through the last tick."""
        bounds = ceil_slot(F.min("tick"), self.period), floor_slot(
            F.max("tick"), self.period
        )
        first, last = ticks.agg(*bounds).first()
        last_polled = prev_open_runs.agg(
            floor_slot(F.max("last_poll"), self.period)
        ).first()[0]
        start = first if last_polled is None else last_polled + 1
        return range(0) if last is None else range(start, last + 1)


def _find_runs_per_block(polls: DataFrame, period: timedelta) -> DataFrame:
    """Find the runs within each block of 64 periods, without sorting or shuffling the raw polls.

    Polls in a block that share a result are combined into a bitmask by map-side aggregation.
    """
    slot = floor_slot("polled_at", period)
    bitmask = F.col("word")
    offset = F.pmod(slot, F.lit(_WORD_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
    bitmasks = polls.groupBy(
        "meter_id", (slot - offset).alias("origin"), *POLL_RESULT_COLUMNS
    ).agg(
        F.bit_or(bit).alias("word"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )

    def find_boundaries(shifted_mask: Column, single_run_col: str) -> Column:
        boundary_bits = bitmask.bitwiseAND(F.bitwise_not(shifted_mask))
        offsets = F.sequence(F.col("lowest"), F.col("highest"))
        boundaries = F.filter(
            offsets, lambda pos: F.getbit(boundary_bits, pos.cast("int")) == 1
        )
        return F.when(
            F.bit_count(boundary_bits) == 1, F.array(single_run_col)
        ).otherwise(boundaries)

    run_starts = find_boundaries(F.shiftleft(bitmask, 1), "lowest").alias("first")
    run_ends = find_boundaries(F.shiftrightunsigned(bitmask, 1), "highest").alias(
        "last"
    )
    return bitmasks.select("*", F.inline(F.arrays_zip(run_starts, run_ends))).select(
        "meter_id",
        slot_start(F.col("origin") + F.col("first"), period).alias("first_poll"),
        slot_start(F.col("origin") + F.col("last"), period).alias("last_poll"),
        (F.col("last") - F.col("first") + 1).alias("poll_count"),
        *POLL_RESULT_COLUMNS,
    )


def _extend_runs(runs: DataFrame, polls: DataFrame, period: timedelta) -> DataFrame:
    """Merge runs and later polls into maximal runs. All meters have the same number of polls."""
    partial_runs = runs.union(_find_runs_per_block(polls, period))
    window = Window.partitionBy("meter_id").orderBy("first_poll")
    expected = F.lag(
        F.struct(
            shift_time("last_poll", period).alias("first_poll"), *POLL_RESULT_COLUMNS
        )
    )
    is_run_start = ~expected.over(window).eqNullSafe(
        F.struct("first_poll", *POLL_RESULT_COLUMNS)
    )
    return (
        partial_runs.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("meter_id", "run", *POLL_RESULT_COLUMNS)
        .agg(
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
            F.sum("poll_count").alias("poll_count"),
        )
    )
