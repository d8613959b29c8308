"""Parse JSON responses from the meter, weather and building services into typed tables.

A response is *valid* if its status is 200 and its entire payload is well-formed JSON with the
feed's structure. Other responses produce no records and are reported by :func:`failed_responses`.
Elements of a valid response are parsed independently, so a malformed field affects only that field.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.functions.text import parse_instant, parse_wall_clock
from loadloom.functions.times import wall_clock
from loadloom.schemas import (
    MEASURE_NAMES,
    POLL_MEASURES,
    REGISTER_NAMES,
    TABLE_SCHEMAS,
    double_columns_ddl,
)

# Schema of a single response element, by feed.
ITEM_SCHEMAS = {
    "hourly": f"startTime string, endTime string, {double_columns_ddl(REGISTER_NAMES)}",
    "minute": f"time string, {double_columns_ddl(MEASURE_NAMES)}",
    "weather": "referenceTime string",
    "unit_energy": "Start string, Value double",
    "listing": (
        "unit_id string, name string, links struct<drilldown: struct<href: string>>, "
        "datasources array<struct<label: string, links: struct<data: struct<href: string>>, "
        "`available-data`: struct<date_from: string, date_to: string>>>"
    ),
}
# Among records with the same key, the one that sorts highest on these columns is the latest.
RECENCY_COLUMNS = ("fetched_at", "response_id", "item_index")
RECENCY_SCHEMA = "fetched_at timestamp, response_id bigint, item_index int"
FAILURE_SCHEMA = (
    "response_id bigint, feed string, source_key string, range_start timestamp, "
    "range_end timestamp, fetched_at timestamp, http_status int, reason string"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload_items() -> Column:
    """Return the elements of a valid response as JSON strings, or null for an invalid response."""

    def parse_elements(payload: Column) -> Column:
        return F.when(
            F.col("feed") == "weather",
            _parse_single_json_value(
                payload, "struct<data: array<string>>", '{"data":["%s"]}'
            )["data"],
        ).otherwise(_parse_single_json_value(payload, "array<string>", '["%s"]'))

    return F.when(
        F.col("http_status") == 200,
        _nullify_string_elements(parse_elements, F.col("payload")),
    )


def failure_reason() -> Column:
    """Return the failure reason for an invalid response."""
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty_payload")
        .otherwise("malformed_payload")
    )


def failed_responses(responses_df: DataFrame, *feeds: str) -> DataFrame:
    """Return the invalid responses for ``feeds`` (all by default), with a failure ``reason``."""
    request_cols = ["feed", "source_key", "range_start", "range_end"]
    return responses_df.filter(
        F.col("feed").isin(*(feeds or ITEM_SCHEMAS)) & parse_payload_items().isNull()
    ).select(
        "response_id",
        *request_cols,
        "fetched_at",
        "http_status",
        failure_reason().alias("reason"),
    )


def parse_item_fields(item: Column, feed: str) -> Column:
    """Parse one element's JSON string using the feed's schema."""
    return F.from_json(item, ITEM_SCHEMAS[feed], _STRICT_JSON)


def hourly_records(responses_df: DataFrame) -> DataFrame:
    """Return one register record per hourly feed element, with its :data:`RECENCY_COLUMNS`."""
    return _explode_items(responses_df, "hourly").select(
        *RECENCY_COLUMNS,
        F.col("source_key").alias("meter_id"),
        parse_instant("startTime").alias("start_time"),
        parse_instant("endTime").alias("end_time"),
        *[F.col(field).alias(name) for field, name in REGISTER_NAMES.items()],
    )


def parse_raw_minute_records(responses_df: DataFrame) -> DataFrame:
    """Return one row per minute feed element, with device field names and the unparsed time."""
    return _explode_items(responses_df, "minute").select(
        *RECENCY_COLUMNS,
        F.col("source_key").alias("meter_id"),
        F.col("time").alias("time_text"),
        *MEASURE_NAMES,
    )


def parse_minute_records(responses_df: DataFrame) -> DataFrame:
    """Return minute records with standard column names and a parsed ``timestamp_utc``."""
    renamed_df = parse_raw_minute_records(responses_df).withColumnsRenamed(
        MEASURE_NAMES
    )
    return renamed_df.withColumn("timestamp_utc", parse_instant("time_text"))


def parse_poll_records(responses_df: DataFrame) -> DataFrame:
    """Parse each minute feed response as a live poll, using its last element or nulls if none."""
    polls_df = responses_df.filter(F.col("feed") == "minute")
    last_item_df = polls_df.withColumn(
        "item", F.try_element_at(parse_payload_items(), F.lit(-1))
    )
    return last_item_df.select(
        "response_id", "fetched_at", "source_key", _fields("minute")
    ).select(
        F.col("response_id").alias("poll_id"),
        F.col("fetched_at").alias("polled_at"),
        F.col("source_key").alias("meter_id"),
        parse_instant("time").alias("reading_time"),
        *POLL_MEASURES,
    )


def weather_records(responses_df: DataFrame) -> DataFrame:
    """Return the temperature from the first observation of each weather feed element."""

    def parse_observations(item: Column) -> Column:
        return F.from_json(item, "observations array<string>", _STRICT_JSON)[
            "observations"
        ]

    first_json = F.get(_nullify_string_elements(parse_observations, F.col("item")), 0)
    first_observation = F.from_json(first_json, "value double", _STRICT_JSON)
    return _explode_items(responses_df, "weather").select(
        *RECENCY_COLUMNS,
        F.col("source_key").alias("station_id"),
        parse_instant("referenceTime").alias("observed_at"),
        first_observation["value"].alias("air_temperature"),
    )


def parse_unit_energy_records(
    responses_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the building feed's readings in ``[start, end)``, in local wall-clock time."""
    records_df = _explode_items(responses_df, "unit_energy").select(
        *RECENCY_COLUMNS,
        F.col("source_key").alias("series_url"),
        parse_wall_clock("Start").alias("start_local"),
        F.col("Value").alias("energy"),
    )
    start_local = F.col("start_local")
    return records_df.filter(
        (start_local >= wall_clock(start)) & (start_local < wall_clock(end))
    )


def parse_listing_records(responses_df: DataFrame) -> DataFrame:
    """Return one ``unit_listings`` row per listing feed element."""
    table_schema = StructType.fromDDL(TABLE_SCHEMAS["unit_listings"])
    return _explode_items(responses_df, "listing").select(
        F.col("source_key").alias("parent_id"),
        F.col("item_index").alias("list_position"),
        F.coalesce("unit_id", F.lit("")).alias("unit_id"),
        F.col("name").alias("unit_name"),
        "links",
        F.col("datasources").cast(table_schema["datasources"].dataType),
    )


def _parse_single_json_value(
    text: Column, value_type: str, sentinel_format: str
) -> Column:
    """Parse ``text`` if it is exactly one JSON value of ``value_type``; otherwise return null.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is
    wrapped in an array, followed by a sentinel of the same type that contains the text's hash. The
    text is valid only if the sentinel is parsed as the second element.
    """
    sentinel = F.format_string(sentinel_format, F.xxhash64(text))
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(F.to_json(F.get(parsed, 1)) == sentinel, F.get(parsed, 0))

    # Going through a lambda parses the JSON only once, however the optimizer moves filters.
    parsed = F.from_json(wrapped_json, f"array<{value_type}>", _STRICT_JSON)
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def _nullify_string_elements(
    parse_elements: Callable[[Column], Column], text: Column
) -> Column:
    """Apply ``parse_elements`` to JSON text, replacing string-encoded objects with null.

    A string-encoded object has only escaped quotes, so none remain once escapes are masked.
    """
    masked_elements = parse_elements(F.regexp_replace(text, r"\\.", "x"))
    validated_elements = F.zip_with(
        parse_elements(text),
        masked_elements,
        lambda element, masked: F.when(masked.contains('"'), element),
    )
    return F.when(text.contains("\\"), validated_elements).otherwise(
        parse_elements(text)
    )


def _explode_items(responses_df: DataFrame, feed: str) -> DataFrame:
    items_df = responses_df.filter(F.col("feed") == feed).select(
        "fetched_at",
        "response_id",
        "source_key",
        F.posexplode(parse_payload_items()).alias("item_index", "item"),
    )
    return items_df.select(*RECENCY_COLUMNS, "source_key", "item", _fields(feed))


def _fields(feed: str) -> Column:
    return F.inline(F.array(parse_item_fields(F.col("item"), feed)))
