"""Detect continuous segments of readings and the gaps between them (gaps and islands).

Readings are pre-aggregated to one span per time slot. Slots are as long as the maximum allowed
gap, so a single slot cannot contain a gap. The windows below therefore process at most one row
per meter and slot (16 per day by default), regardless of the meter's sampling rate.
"""

import warnings
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.times import HOUR, WEEK, to_micros, shift_time, floor_slot
from loadloom.plans.ordered import top_n_per_group
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, SeriesColumns

MAX_GAP = timedelta(minutes=90)
MIN_USABLE_ROWS = 72
SEGMENT_SCHEMA = (
    "meter_id string, first_time timestamp, last_time timestamp, segment_rows bigint"
)


class NoUsableSegmentWarning(UserWarning):
    """No meter has a continuous segment long enough for training."""


def slot_spans(
    readings: DataFrame,
    series: SeriesColumns = HOURLY_LOAD,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Aggregate readings to per-slot spans: ``first_time``, ``last_time``, ``segment_rows``."""
    return (
        series.points(readings)
        .groupBy(series.key, floor_slot(series.time, max_gap).alias("_slot"))
        .agg(
            F.min(series.time).alias("first_time"),
            F.max(series.time).alias("last_time"),
            F.count("*").alias("segment_rows"),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str = HOURLY_LOAD.key, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart; ``segment_id`` starts at 1."""
    window = Window.partitionBy(key).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        F.col("first_time") > shift_time(previous_end, max_gap), F.lit(True)
    )
    return (
        spans.withColumn("_opens", is_start)
        .withColumn("segment_id", F.count_if("_opens").over(window).cast("int"))
        .groupBy(key, "segment_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("segment_rows").alias("segment_rows"),
        )
    )


def filter_mergeable_segments(
    segments: DataFrame,
    spans: DataFrame,
    key: str = HOURLY_LOAD.key,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Keep merge candidates: segments within ``max_gap`` of their meter's range of new spans."""
    bounds = spans.groupBy(key).agg(
        shift_time(F.min("first_time"), -max_gap).alias("_from"),
        shift_time(F.max("last_time"), max_gap).alias("_to"),
    )
    candidates = segments.join(bounds, key).filter(
        "last_time >= _from AND first_time <= _to"
    )
    return candidates.select(*segments.columns)


def find_segments(
    readings: DataFrame,
    series: SeriesColumns = HOURLY_LOAD,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Return one row per meter and segment; a gap longer than ``max_gap`` starts a new segment."""
    return merge_spans(slot_spans(readings, series, max_gap), series.key, max_gap)


def with_gap_totals(segments: DataFrame, key: str = HOURLY_LOAD.key) -> DataFrame:
    """Add the meter's ``gap_count`` and ``largest_gap_hours`` to each segment."""
    meter_window = Window.partitionBy(key)
    previous_end = F.lag("last_time").over(meter_window.orderBy("segment_id"))
    gap_hours = (F.unix_micros("first_time") - F.unix_micros(previous_end)) / to_micros(
        HOUR
    )
    return segments.withColumn("_gap", gap_hours).select(
        *segments.columns,
        F.count("_gap").over(meter_window).alias("gap_count"),
        F.max("_gap").over(meter_window).alias("largest_gap_hours"),
    )


def usable_segments(segments: DataFrame, min_rows: int = MIN_USABLE_ROWS) -> DataFrame:
    """Keep the segments that are long enough for training."""
    return segments.filter(F.col("segment_rows") >= min_rows)


def largest_segments(
    segments: DataFrame,
    meter_ids: Collection[str] | None = None,
    key: str = HOURLY_LOAD.key,
) -> DataFrame:
    """Keep each meter's segment with the most rows, breaking ties by earliest segment.

    If ``meter_ids`` is given, only those meters are filtered; the others keep all their segments.
    """
    is_target = F.lit(True) if meter_ids is None else F.col(key).isin(list(meter_ids))
    order = [F.desc("segment_rows"), "segment_id"]
    largest = top_n_per_group(
        segments.filter(is_target), [key], order, 1, "_rank"
    ).drop("_rank")
    return largest.unionByName(segments.filter(~is_target))


def filter_readings_by_segments(
    readings: DataFrame, segments: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Keep readings that fall within ``segments``, adding ``segment_id`` and ``segment_rows``."""
    # Bin the range join by week to avoid comparing each reading with all of its meter's segments.
    weeks = F.sequence(floor_slot("first_time", WEEK), floor_slot("last_time", WEEK))
    return lookup_join(
        readings.withColumn("_week", floor_slot(series.time, WEEK)),
        segments.withColumn("_week", F.explode(weeks)),
        [series.key, "_week"],
        "inner",
        where=F.col(series.time).between(F.col("first_time"), F.col("last_time")),
    ).select(*readings.columns, "segment_id", "segment_rows")


def best_covered_meter(segments: DataFrame, key: str = HOURLY_LOAD.key) -> DataFrame:
    """Return the meter with the most rows in :func:`usable_segments`, breaking ties by lowest id.

    If there is none, the result is empty and a :class:`NoUsableSegmentWarning` is issued.
    """
    best_meter = materialize(
        segments.groupBy(key)
        .agg(
            F.sum("segment_rows").alias("usable_rows"),
            F.count("*").alias("usable_segments"),
        )
        .orderBy(F.desc("usable_rows"), key)
        .limit(1)
    )
    if best_meter.isEmpty():
        warnings.warn(
            "no meter has a usable segment", NoUsableSegmentWarning, stacklevel=2
        )
    return best_meter
