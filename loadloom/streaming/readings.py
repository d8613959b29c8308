"""Streaming jobs for readings. Results are independent of arrival order and batch boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import HOUR, floor_time
from loadloom.operators.quality import (
    STATS_MERGE_FUNCTIONS,
    counts_from_stats,
    daily_quality_stats,
)
from loadloom.operators.segments import (
    MAX_GAP,
    SEGMENT_SCHEMA,
    merge_spans,
    filter_mergeable_segments,
    slot_spans,
)
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.workspace import materialize
from loadloom.schemas import (
    MEASURES,
    MINUTE_COLUMNS,
    MINUTE_POWER,
    TABLE_SCHEMAS,
    double_columns_ddl,
)
from loadloom.sources.dated import DatedTable
from loadloom.sources.payloads import (
    FAILURE_SCHEMA,
    RECENCY_COLUMNS,
    RECENCY_SCHEMA,
    failed_responses,
    parse_minute_records,
)
from loadloom.sources.versioned import AppendTable, UpsertTable
from loadloom.streaming.job import StreamJob


class MinuteIngest(StreamJob):
    """Parses minute payloads into the standard table, keeping the latest fetch of each reading.

    New readings are appended; stored data is rewritten only where a batch replaces a reading.
    """

    feed_table = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = DatedTable(
            spark,
            f"{folder}/readings",
            f"{TABLE_SCHEMAS['minute_readings']}, {RECENCY_SCHEMA}",
            ["meter_id", "timestamp_utc"],
            "timestamp_utc",
            precedence=RECENCY_COLUMNS,
        )
        self.failures = AppendTable(spark, f"{folder}/failed_responses", FAILURE_SCHEMA)
        self.timeless = AppendTable(
            spark,
            f"{folder}/timeless_readings",
            f"meter_id string, time_text string, {double_columns_ddl(MEASURES)}, {RECENCY_SCHEMA}",
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(F.col("feed") == "minute")

    def apply(self, batch: DataFrame, version: int) -> None:
        records = materialize(parse_minute_records(batch))
        has_timestamp = F.col("timestamp_utc").isNotNull()
        self.failures.append(failed_responses(batch), version)
        self.timeless.append(records.filter(~has_timestamp), version)
        latest = deduplicate_by_precedence(
            records.filter(has_timestamp), self.readings.keys, RECENCY_COLUMNS
        )
        self.readings.upsert(latest, version)

    def result(self) -> DataFrame:
        return self.readings.read().select(*MINUTE_COLUMNS)


class HourlyRollup(StreamJob):
    """Maintains hourly mean power per meter; each batch writes only its own partial aggregates."""

    feed_table = "minute_readings"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = UpsertTable(
            spark,
            f"{folder}/hours",
            "meter_id string, hour_start timestamp, reading_count bigint, power_count bigint, "
            "power_sum double",
            ["meter_id", "hour_start"],
            merges=dict.fromkeys(["reading_count", "power_count", "power_sum"], F.sum),
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return MINUTE_POWER.points(feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        key_col, time_col, power_col = MINUTE_POWER.names
        partials = batch.groupBy(
            key_col, floor_time(time_col, HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("reading_count"),
            F.count(power_col).alias("power_count"),
            F.sum(power_col).alias("power_sum"),
        )
        self.hours.upsert(partials, version)

    def result(self) -> DataFrame:
        mean = F.try_divide("power_sum", "power_count").alias("mean_power")
        return self.hours.read().select("meter_id", "hour_start", "reading_count", mean)


class QualityMonitor(StreamJob):
    """Maintains per-meter counts of null values, negative values and missing hours.

    Filled hours are tracked in a 24-bit mask per meter and date, so a late record fills its hour
    and a duplicate does not count that hour twice.
    """

    feed_table = "hourly_readings"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = DatedTable(
            spark,
            f"{folder}/days",
            "meter_id string, reading_date date, hour_bits int",
            ["meter_id", "reading_date"],
            "reading_date",
        )
        self.tallies = UpsertTable(
            spark,
            f"{folder}/tallies",
            "meter_id string, total_records bigint, null_values bigint, negative_values bigint, "
            "filled_hours bigint, first_time timestamp, last_time timestamp",
            ["meter_id"],
            merges=STATS_MERGE_FUNCTIONS,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        incoming = materialize(daily_quality_stats(batch))
        stored = self.days.read(before=version, dates_of=incoming)
        stored_mask = F.coalesce("known_bits", F.lit(0))
        merged_mask = stored_mask.bitwiseOR(F.col("hour_bits"))
        newly_filled = F.bit_count(merged_mask.bitwiseXOR(stored_mask)).cast("long")
        daily_stats = materialize(
            incoming.join(
                stored.withColumnRenamed("hour_bits", "known_bits"),
                self.days.keys,
                "left",
            )
            .withColumns({"hour_bits": merged_mask, "filled_hours": newly_filled})
            .drop("known_bits")
        )
        self.days.upsert(daily_stats.filter(F.col("filled_hours") > 0), version)
        self.tallies.upsert(self.tallies.merged(daily_stats), version)

    def result(self) -> DataFrame:
        return counts_from_stats(self.tallies.read())


class SegmentTracker(StreamJob):
    """Tracks contiguous segments of minute readings per meter; late rows extend or merge them."""

    feed_table = "minute_readings"

    def __init__(self, spark: SparkSession, folder: str, max_step: timedelta = MAX_GAP):
        super().__init__(spark, folder)
        self.max_step = max_step
        self.segments = UpsertTable(
            spark, f"{folder}/segments", SEGMENT_SCHEMA, ["meter_id", "first_time"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return MINUTE_POWER.points(feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        spans = materialize(slot_spans(batch, MINUTE_POWER, self.max_step))
        stored = self.segments.read(before=version)
        mergeable = materialize(
            filter_mergeable_segments(stored, spans, "meter_id", self.max_step)
        )
        merged = merge_spans(mergeable.unionByName(spans), "meter_id", self.max_step)
        self.segments.upsert(merged, version, retired=mergeable)

    def result(self) -> DataFrame:
        return self.segments.read()
