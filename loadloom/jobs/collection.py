"""Jobs that fetch API responses and ingest them into tables."""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.times import as_utc, instant
from loadloom.operators.live import FRESHNESS_THRESHOLD
from loadloom.operators.unit_links import energy_links
from loadloom.operators.unit_tree import distinct_units, child_listing_id
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import (
    HOURLY_COLUMNS,
    MEASURE_NAMES,
    STATION_TEMPERATURE,
    UNIT_ENERGY,
)
from loadloom.sources import payloads
from loadloom.sources.chunks import (
    CHUNK_KEYS,
    LANDING_SCHEMA,
    Source,
    get_latest_successful_responses,
    get_chunk_statuses,
    plan_chunks,
    plan_requests,
    with_record_counts,
)
from loadloom.sources.delimited import write_csv
from loadloom.sources.history import HourlyHistory
from loadloom.sources.tables import Input, parquet_input
from loadloom.sources.versioned import AppendTable, UpsertTable

CHUNKS_PER_WRITE = 1_000_000


def get_landing_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the landing table where :func:`collect_chunks` stores payloads and errors."""
    return AppendTable(spark, f"{folder}/responses", LANDING_SCHEMA)


def open_requests(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of listings and chunks still pending after the last building collection."""
    schema = (
        "feed string, source_key string, range_start timestamp, range_end timestamp, "
        "attempts bigint, outcome string"
    )
    return UpsertTable(spark, f"{folder}/open_requests", schema, CHUNK_KEYS)


def collect_chunks(
    spark: SparkSession,
    chunks: DataFrame,
    source: Source,
    folder: str,
    *,
    chunks_per_write: int = CHUNKS_PER_WRITE,
) -> DataFrame:
    """Fetch the chunks that are not yet ``ok``, land the responses, and return all chunk statuses.

    Rerun on the same folder to resume an interrupted run or retry failed chunks. An interruption
    loses the responses for at most about ``chunks_per_write`` chunks.
    """
    chunks = materialize(chunks)
    landing_table = get_landing_table(spark, folder)
    existing = landing_table.read()
    pending = materialize(
        get_chunk_statuses(chunks, existing).filter(F.col("outcome") != "ok")
    )
    _fetch_and_land_responses(
        pending,
        source,
        landing_table,
        existing,
        math.ceil(pending.count() / chunks_per_write),
    )
    return get_chunk_statuses(chunks, landing_table.read())


def poll_meters(
    meters: DataFrame, source: Source, now: datetime, landing_path: str
) -> None:
    """Poll each meter for its latest reading and land the results for the live streaming jobs."""
    requests = plan_requests(
        meters.select("meter_id"), "minute", as_utc(now) - FRESHNESS_THRESHOLD, now
    )
    payloads.parse_poll_records(source(requests)).write.mode("append").parquet(
        landing_path
    )


def crawl_listings(
    spark: SparkSession, roots: DataFrame, source: Source, now: datetime, folder: str
) -> DataFrame:
    """Crawl listings breadth-first from ``roots`` and return them as a ``unit_listings`` table.

    Each listing is fetched once, even if several link to it, and failed listings are treated as
    empty. Rerun with the same ``now`` to retry failures; a different ``now`` starts a new crawl.
    Each level reads only the responses to its own requests, so cost does not multiply with depth.
    """
    landing_table = get_landing_table(spark, folder)
    is_current_crawl = (F.col("feed") == "listing") & (
        F.col("range_start") == instant(now)
    )
    existing = landing_table.read().filter(is_current_crawl)
    fetched_keys = existing.filter(F.col("record_count").isNotNull()).select(
        "source_key"
    )
    known_links = (
        materialize(_extract_child_links(existing))
        if landing_table.next_version()
        else _extract_child_links(existing)
    )

    frontier = visited = materialize(roots.toDF("source_key").distinct())
    while count := frontier.count():
        pending = plan_requests(
            frontier.join(fetched_keys, "source_key", "left_anti"), "listing", now, now
        )
        version = landing_table.next_version()
        _fetch_and_land_responses(
            pending,
            source,
            landing_table,
            existing,
            math.ceil(count / CHUNKS_PER_WRITE),
        )
        new_links = _extract_child_links(landing_table.added_since(version))
        links = new_links.union(known_links.join(frontier, "source_key", "left_semi"))
        frontier = materialize(
            links.select(F.col("below").alias("source_key")).subtract(visited)
        )
        visited = visited.union(frontier)
    responses = (
        landing_table.read()
        .filter(is_current_crawl)
        .join(visited, "source_key", "left_semi")
    )
    return payloads.parse_listing_records(get_latest_successful_responses(responses))


def collect_building_energy(
    spark: SparkSession,
    roots: DataFrame,
    source: Source,
    folder: str,
    *,
    base_url: str,
    start: date,
    end: date,
    now: datetime,
) -> DataFrame:
    """Discover the units under ``roots`` and fetch their energy from ``start`` up to ``end``.

    Returns one row per unit and reading, with the unit's counts of ok, failed and absent weekly
    chunks. A unit without readings gets a single row with null reading columns. A series shared by
    several units is fetched once. Failed and absent requests are recorded in :func:`open_requests`;
    rerun on the same folder with the same ``now`` to retry only those.
    """
    roots = materialize(roots.toDF("listing").distinct())
    listings = materialize(crawl_listings(spark, roots, source, now, folder))
    units = materialize(energy_links(distinct_units(listings, roots), base_url))
    links = units.select("energy_link").filter(F.col("energy_link") != "").distinct()
    time_range = {"start": instant(start), "end": instant(end)}
    chunks = plan_chunks(links, "unit_energy", key="energy_link", **time_range)
    chunk_statuses = materialize(collect_chunks(spark, chunks, source, folder))

    responses = get_landing_table(spark, folder).read()
    pending_table = open_requests(spark, folder)
    listing_ids = roots.union(listings.select(child_listing_id())).dropna().distinct()
    listing_statuses = get_chunk_statuses(
        plan_requests(listing_ids, "listing", now, now), responses
    )
    pending = listing_statuses.union(chunk_statuses).filter(F.col("outcome") != "ok")
    pending_table.upsert(
        pending, pending_table.next_version(), retired=pending_table.read()
    )

    energy_responses = lookup_join(
        responses, chunk_statuses.select("response_id"), ["response_id"], "left_semi"
    )
    return _join_collection_results(
        units,
        chunk_statuses,
        payloads.parse_unit_energy_records(energy_responses, start, end),
    )


def export_hourly_history(
    spark: SparkSession, responses: Input, output: str
) -> DataFrame:
    """Write the hourly feed as comma-delimited CSV to ``records``, and its ``failures``."""
    responses = _record_failures(spark, responses, "hourly", output)
    records = payloads.hourly_records(responses).drop("fetched_at")
    write_csv(records.select(*HOURLY_COLUMNS), f"{output}/records")
    return records


def export_minute_history(
    spark: SparkSession, responses: Input, output: str
) -> DataFrame:
    """Write the raw minute feed as semicolon-delimited CSV to ``records``, and its ``failures``."""
    responses = _record_failures(spark, responses, "minute", output)
    records = payloads.parse_raw_minute_records(responses).drop("fetched_at")
    export = records.select(
        F.col("time_text").alias("time"), *MEASURE_NAMES, "meter_id"
    )
    write_csv(export, f"{output}/records", sep=";")
    return records


def ingest_weather(spark: SparkSession, responses: Input, output: str) -> DataFrame:
    """Write each station's temperature history to ``records``, and the feed's ``failures``."""
    responses = _record_failures(spark, responses, "weather", output)
    records = payloads.weather_records(responses).drop("fetched_at")
    write_csv(records.select(*STATION_TEMPERATURE.names), f"{output}/records")
    return records


def ingest_unit_energy(
    spark: SparkSession, responses: Input, output: str, *, start: date, end: date
) -> DataFrame:
    """Write the units' energy from ``start`` up to ``end`` to ``records``, and the ``failures``."""
    responses = _record_failures(spark, responses, "unit_energy", output)
    records = payloads.parse_unit_energy_records(responses, start, end).drop(
        "fetched_at"
    )
    records.select(*UNIT_ENERGY.names).write.parquet(f"{output}/records")
    return records


def upsert_hourly_history(
    spark: SparkSession, stored: Input, responses: Input, folder: str
) -> DataFrame:
    """Upsert the hourly feed into the history in ``folder``, initialized from ``stored`` if new."""
    history = HourlyHistory(spark, folder)
    fetched = payloads.hourly_records(parquet_input(spark, responses, "api_responses"))
    history.merge(fetched, parquet_input(spark, stored, "hourly_readings"))
    return history.read()


def _fetch_and_land_responses(
    chunks: DataFrame,
    source: Source,
    landing_table: AppendTable,
    existing: DataFrame,
    num_batches: int,
) -> None:
    """Fetch the chunks in ``num_batches`` batches, appending the responses after each batch."""
    for batch_index in range(num_batches):
        batch = chunks.select(*CHUNK_KEYS).filter(
            F.pmod(F.xxhash64(*CHUNK_KEYS), F.lit(num_batches)) == batch_index
        )
        # Deduplicate, since a recorded source replays the same failed response on every retry.
        responses = source(batch).join(existing, "response_id", "left_anti")
        landing_table.append(
            with_record_counts(responses), landing_table.next_version()
        )


def _extract_child_links(responses: DataFrame) -> DataFrame:
    """Extract parent (``source_key``) and child (``below``) ID pairs from listing responses."""
    items = payloads.parse_listing_records(get_latest_successful_responses(responses))
    return (
        items.select("parent_id", child_listing_id())
        .toDF("source_key", "below")
        .dropna()
    )


def _join_collection_results(
    units: DataFrame, statuses: DataFrame, records: DataFrame
) -> DataFrame:
    """Join each unit to the chunk status counts and readings for its energy link."""
    join_keys = ["energy_link"]
    conditions = {
        f"{status}_chunks": F.col("outcome") == status
        for status in ("ok", "failed", "absent")
    }
    counts = statuses.groupBy(F.col("source_key").alias(*join_keys)).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    units_with_counts = materialize(
        lookup_join(units, counts, join_keys).fillna(0, list(conditions))
    )
    readings = materialize(
        records.drop("fetched_at").withColumnRenamed("series_url", *join_keys)
    )
    unmatched = lookup_join(
        units_with_counts,
        readings.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    matched = lookup_join(readings, units_with_counts, join_keys, "inner")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def _record_failures(
    spark: SparkSession, source: Input, feed: str, output: str
) -> DataFrame:
    responses = parquet_input(spark, source, "api_responses")
    write_csv(payloads.failed_responses(responses, feed), f"{output}/failures")
    return responses
