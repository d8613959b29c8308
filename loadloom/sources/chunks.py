"""Fetch long time ranges from a remote API in chunks.

A *chunk* is a request: ``feed``, ``source_key``, ``range_start`` and ``range_end``. A *source*
maps a DataFrame of chunks to a DataFrame of responses. The caller handles auth and transport.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column
from loadloom.functions.times import HOUR, WEEK, floor_div, instant, to_micros
from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.skew import explode_range, lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import TABLE_SCHEMAS
from loadloom.sources.payloads import parse_payload_items

CHUNK_KEYS = ["feed", "source_key", "range_start", "range_end"]
LANDING_SCHEMA = f"{TABLE_SCHEMAS['api_responses']}, error string, record_count int"
# Maximum time range per request for each feed.
CHUNK_LENGTHS = {"hourly": WEEK, "minute": HOUR, "weather": WEEK, "unit_energy": WEEK}

_FETCHED_SCHEMA = (
    "feed string, source_key string, range_start timestamp, range_end timestamp, "
    "fetched_at timestamp, http_status int, payload string, error string"
)

Source = Callable[[DataFrame], DataFrame]
Fetch = Callable[[str, str, datetime, datetime], tuple[int, str | None]]


def plan_chunks(
    keys: DataFrame,
    feed: str,
    *,
    key: str,
    start: ColumnOrName,
    end: ColumnOrName,
    length: timedelta | None = None,
) -> DataFrame:
    """Split each key's range into consecutive chunks, truncating the last; skip empty ranges."""
    step_micros = to_micros(length or CHUNK_LENGTHS[feed])
    ranges = keys.select(
        F.col(key).alias("source_key"),
        F.unix_micros(as_column(start)).alias("start"),
        F.unix_micros(as_column(end)).alias("end"),
    )
    last_index = floor_div(F.col("end") - F.col("start") - 1, step_micros)
    chunk_start = F.col("start") + F.col("index") * step_micros
    return explode_range(ranges, "index", F.lit(0), last_index).select(
        F.lit(feed).alias("feed"),
        "source_key",
        F.timestamp_micros(chunk_start).alias("range_start"),
        F.timestamp_micros(F.least(chunk_start + step_micros, "end")).alias(
            "range_end"
        ),
    )


def plan_meter_chunks(
    meters: DataFrame, minute_start: datetime, until: datetime
) -> DataFrame:
    """Plan hourly chunks from each meter's ``collect_from``, minute chunks from ``minute_start``."""
    end = instant(until)
    hourly_chunks = plan_chunks(
        meters, "hourly", key="meter_id", start="collect_from", end=end
    )
    minute_chunks = plan_chunks(
        meters, "minute", key="meter_id", start=instant(minute_start), end=end
    )
    return hourly_chunks.unionByName(minute_chunks)


def plan_requests(
    keys: DataFrame, feed: str, start: datetime, end: datetime
) -> DataFrame:
    """Plan one request for each row of the single-column DataFrame ``keys``."""
    request_cols = F.lit(feed), keys[0], instant(start), instant(end)
    return keys.select(*request_cols).toDF(*CHUNK_KEYS)


def with_record_counts(responses: DataFrame) -> DataFrame:
    """Add ``record_count``: the number of payload items if successful, otherwise null."""
    return responses.withColumn("record_count", F.array_size(parse_payload_items()))


def get_chunk_statuses(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each chunk as ``ok``, ``failed`` (all attempts failed) or ``absent`` (no attempts).

    ``responses`` must come from :func:`with_record_counts`, so no payload is read.
    ``response_id`` and ``record_count`` are taken from the chunk's latest successful response.
    """
    successful_response = F.when(
        F.col("record_count").isNotNull(),
        F.struct("fetched_at", "response_id", "record_count"),
    )
    response_stats = responses.groupBy(*CHUNK_KEYS).agg(
        F.count("*").alias("tries"), F.max(successful_response).alias("best")
    )
    outcome = (
        F.when(F.col("best").isNotNull(), "ok")
        .when(F.col("tries").isNotNull(), "failed")
        .otherwise("absent")
    )
    return chunks.join(response_stats, CHUNK_KEYS, "left").select(
        *CHUNK_KEYS,
        F.coalesce("tries", F.lit(0)).alias("attempts"),
        outcome.alias("outcome"),
        "best.response_id",
        "best.record_count",
    )


def get_latest_successful_responses(responses: DataFrame) -> DataFrame:
    """Return each chunk's latest successful response, matching :func:`get_chunk_statuses`."""
    successful_responses = responses.filter(F.col("record_count").isNotNull())
    return deduplicate_by_precedence(
        successful_responses, CHUNK_KEYS, ["fetched_at", "response_id"]
    )


def make_recorded_source(responses: DataFrame) -> Source:
    """Create a source that returns the recorded responses exactly matching each chunk."""

    def get_responses(chunks: DataFrame) -> DataFrame:
        recorded = lookup_join(responses, chunks, CHUNK_KEYS, "left_semi")
        return recorded.withColumn("error", F.lit(None).cast("string"))

    return get_responses


def make_fetch_source(fetch: Fetch, parallelism: int) -> Source:
    """Create a source that calls ``fetch(feed, key, start, end)`` per chunk on the executors.

    ``fetch`` takes UTC times and returns the HTTP status and body. Exceptions are recorded in
    the ``error`` column and do not fail the job. ``parallelism`` limits concurrent calls.
    """

    def fetch_chunk(chunk: dict) -> dict:
        start, end = (
            chunk[name].astimezone(timezone.utc)
            for name in ("range_start", "range_end")
        )
        try:
            status, payload = fetch(chunk["feed"], chunk["source_key"], start, end)
            result = {"http_status": status, "payload": payload}
        except Exception as error:
            result = {"error": f"{type(error).__name__}: {error}"}
        return {**chunk, **result, "fetched_at": datetime.now(timezone.utc)}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = [
            ("fetched_at", pa.timestamp("us", "UTC")),
            ("http_status", pa.int32()),
            ("payload", pa.string()),
            ("error", pa.string()),
        ]
        for batch in batches:
            schema = pa.schema([*batch.schema, *response_fields])
            # Payloads can be large, so yield each response immediately instead of buffering.
            for chunk in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([fetch_chunk(chunk)], schema)

    def get_responses(chunks: DataFrame) -> DataFrame:
        repartitioned = chunks.select(*CHUNK_KEYS).repartition(parallelism, *CHUNK_KEYS)
        fetched = repartitioned.mapInArrow(fetch_partition, _FETCHED_SCHEMA)
        # Materialize eagerly so that downstream retries do not call the API again.
        return materialize(
            fetched.withColumn("response_id", F.xxhash64(*CHUNK_KEYS, "fetched_at"))
        )

    return get_responses
