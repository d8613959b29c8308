"""Filter readings by meter, time range and recency."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from loadloom.functions.numbers import replace_nans_with_null
from loadloom.functions.times import DAY, WEEK, as_datetime, as_utc, instant, wall_clock
from loadloom.plans.ordered import top_n_per_group, deduplicate_by_precedence
from loadloom.plans.skew import lookup_join
from loadloom.plans.skew import lookup_join
from loadloom.schemas import HOURLY_LOAD, MINUTE_POWER, SeriesColumns


def slice_readings(
    readings: DataFrame,
    series: SeriesColumns = MINUTE_POWER,
    *,
    meters: Collection[str] | DataFrame | None = None,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Keep the rows that match all given filters, replacing NaN with null.

    ``meters`` is a collection of ids or a DataFrame with the key column. ``start`` is inclusive and
    ``end`` is exclusive. Bounds are UTC, or wall-clock times if the time column has no time zone.
    """
    time = F.col(series.time)
    is_ntz = isinstance(readings.schema[series.time].dataType, TimestampNTZType)
    to_literal = wall_clock if is_ntz else instant
    if day is not None:
        readings = readings.filter(
            (time >= to_literal(day)) & (time < to_literal(day + DAY))
        )
    if start is not None:
        readings = readings.filter(time >= to_literal(start))
    if end is not None:
        readings = readings.filter(time < to_literal(end))
    if isinstance(meters, DataFrame):
        readings = lookup_join(
            readings, meters.select(series.key), [series.key], "left_semi"
        )
    elif meters is not None:
        readings = readings.filter(F.col(series.key).isin(list(meters)))
    return replace_nans_with_null(readings)


def filter_trailing_period(
    readings: DataFrame,
    now: datetime,
    period: timedelta = DAY,
    series: SeriesColumns = HOURLY_LOAD,
) -> DataFrame:
    """Keep the rows between ``now - period`` and ``now``, inclusive."""
    is_recent = F.col(series.time).between(instant(as_utc(now) - period), instant(now))
    return replace_nans_with_null(readings.filter(is_recent))


def last_complete_week(today: date) -> tuple[date, date]:
    """Return the start and exclusive end of the last complete week, both Mondays.

    On a Sunday, the current week is still incomplete.
    """
    monday = as_datetime(today).date() - timedelta(days=today.weekday())
    return monday - WEEK, monday


def latest_readings(
    readings: DataFrame, n: int = 24, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Return each meter's latest ``n`` rows regardless of age; ``recency_rank`` 1 is the newest."""
    newest_first = [F.desc(series.time), F.desc_nulls_first(series.value)]
    latest = top_n_per_group(
        series.points(readings), [series.key], newest_first, n, "recency_rank"
    )
    return latest.select(series.key, "recency_rank", series.time, series.value)


def upsert_readings(
    history: DataFrame, updates: DataFrame, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Upsert ``updates`` into ``history``, replacing all rows with the same meter and time.

    Updates are deduplicated by meter and time, keeping the row with the greatest values.
    """
    keys = [series.key, series.time]
    history, updates = replace_nans_with_null(history), replace_nans_with_null(
        updates.select(*history.columns)
    )
    other_columns = updates.drop(*series.names).columns
    updates = deduplicate_by_precedence(updates, keys, [series.value, *other_columns])
    return lookup_join(history, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )
