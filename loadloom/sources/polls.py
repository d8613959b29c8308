"""Look up each meter's latest reading from the meter service or from stored readings.

A *poll source* takes requests (``meter_id`` and ``polled_at``) and returns one row per request,
with the meter's latest reading in the preceding five minutes (bounds inclusive) or nulls if there
is none. A failed poll also returns nulls, with the reason in ``error``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.numbers import nan_to_null
from loadloom.functions.text import parse_instant
from loadloom.functions.times import MINUTE, shift_time, floor_slot, slot_start
from loadloom.operators.live import FRESHNESS_THRESHOLD
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import MEASURE_NAMES, POLL_MEASURES
from loadloom.sources.chunks import CHUNK_KEYS, Source
from loadloom.sources.payloads import (
    failure_reason,
    parse_item_fields,
    parse_payload_items,
)

POLL_KEYS = ["meter_id", "polled_at"]
POLL_RESULT_COLUMNS = ["reading_time", *POLL_MEASURES]

PollSource = Callable[[DataFrame], DataFrame]


def make_service_poll_source(source: Source) -> PollSource:
    """Create a poll source for a service's minute feed, using each poll's latest valid response."""

    def parse_reading(item: Column, position: Column) -> Column:
        reading_time = parse_instant(item["time"]).alias("reading_time")
        measures = [item[name].alias(name) for name in POLL_MEASURES]
        in_range = reading_time.between(F.col("range_start"), F.col("range_end"))
        return F.when(
            in_range, F.struct(reading_time, position.alias("position"), *measures)
        )

    def get_poll_results(polls_df: DataFrame) -> DataFrame:
        request_cols = (
            F.lit("minute"),
            "meter_id",
            shift_time("polled_at", -FRESHNESS_THRESHOLD),
            "polled_at",
        )
        chunks_df = materialize(polls_df.select(*request_cols).toDF(*CHUNK_KEYS))
        items = F.transform(
            parse_payload_items(), lambda item: parse_item_fields(item, "minute")
        )
        is_valid = F.col("items").isNotNull()
        outcome = F.struct(
            *[is_valid.alias("is_good"), "fetched_at", "response_id"],
            F.array_max(F.transform("items", parse_reading)).alias("latest"),
            F.when(~is_valid, F.coalesce("error", failure_reason())).alias("error"),
        )
        responses_df = source(chunks_df).withColumn("items", items)
        outcomes_df = responses_df.groupBy(*CHUNK_KEYS).agg(
            F.max(outcome).alias("outcome")
        )
        error = F.when(F.col("outcome").isNull(), "no_answer").otherwise(
            F.col("outcome.error")
        )
        return chunks_df.join(outcomes_df, CHUNK_KEYS, "left").select(
            F.col("source_key").alias("meter_id"),
            F.col("range_end").alias("polled_at"),
            *[f"outcome.latest.{name}" for name in POLL_RESULT_COLUMNS],
            error.alias("error"),
        )

    return get_poll_results


def make_stored_poll_source(readings_df: DataFrame) -> PollSource:
    """Create a poll source that replays the service from stored minute readings.

    Timestamp ties are broken by the highest measure values. Each reading's validity interval is
    computed from the readings alone, so the far more numerous polls only need to look up the
    intervals for their meter and minute.
    """
    timestamp = F.col("timestamp_utc")
    measures = [nan_to_null(MEASURE_NAMES[name]).alias(name) for name in POLL_MEASURES]
    result_cols = timestamp.alias("reading_time"), *measures

    def get_poll_results(polls_df: DataFrame) -> DataFrame:
        polled_at = F.col("polled_at")
        bound_exprs = shift_time(F.min(polled_at), -FRESHNESS_THRESHOLD), F.max(
            polled_at
        )
        bounds = polls_df.agg(*map(F.unix_micros, bound_exprs)).first()
        in_range = timestamp.between(
            *[F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
        )
        intervals_df = _explode_by_minute(
            readings_df.filter(in_range).select("meter_id", *result_cols)
        )
        requests_df = polls_df.select(
            *POLL_KEYS, floor_slot(polled_at, MINUTE).alias("minute")
        )
        in_interval = (F.col("reading_time") <= polled_at) & (
            F.unix_micros(polled_at) <= F.col("last_micro")
        )
        joined_df = lookup_join(
            requests_df, intervals_df, ["meter_id", "minute"], where=in_interval
        )
        return joined_df.select(
            *POLL_KEYS, *POLL_RESULT_COLUMNS, F.lit(None).cast("string").alias("error")
        )

    return get_poll_results


def _explode_by_minute(readings_df: DataFrame) -> DataFrame:
    """Explode each reading into one row per ``minute`` in which it is the latest fresh reading.

    ``last_micro`` is the inclusive end of the row's validity interval, in epoch microseconds.
    """
    expiry = shift_time("reading_time", FRESHNESS_THRESHOLD)
    minutes = F.sequence(floor_slot("reading_time", MINUTE), floor_slot(expiry, MINUTE))
    window = Window.partitionBy("meter_id", "minute").orderBy(*POLL_RESULT_COLUMNS)
    next_reading_micros = F.unix_micros(F.lead("reading_time").over(window))
    valid_from_micros = F.unix_micros(
        F.greatest("reading_time", slot_start("minute", MINUTE))
    )
    return (
        readings_df.withColumn("minute", F.explode(minutes))
        .withColumn(
            "last_micro", F.least(F.unix_micros(expiry), next_reading_micros - 1)
        )
        .filter(valid_from_micros <= F.col("last_micro"))
    )
