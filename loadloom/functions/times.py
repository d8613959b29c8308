"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def floor_slot(time: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the ``step``-sized slot containing ``time``, counted from the epoch."""
    return floor_div(F.unix_micros(time), to_micros(step))


def ceil_slot(time: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the first slot that starts at or after ``time``."""
    return -floor_div(-F.unix_micros(time), to_micros(step))


def slot_start(slot: ColumnOrName, step: timedelta) -> Column:
    """Return the start timestamp for a slot index."""
    return F.timestamp_micros(as_column(slot) * to_micros(step))


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )


def shift_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def slot_of_day(time: ColumnOrName, step: timedelta) -> Column:
    """Return the number of complete ``step``-sized slots since UTC midnight."""
    micros_of_day = F.pmod(F.unix_micros(time), F.lit(to_micros(DAY)))
    return F.call_function("div", micros_of_day, F.lit(to_micros(step))).cast("int")


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return slot_of_day(time, HOUR)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(floor_slot(time, DAY).cast("int"))


def is_weekend(day: ColumnOrName) -> Column:
    """Check if a date is a Saturday or a Sunday."""
    return F.weekday(day) >= WEEKDAY_NAMES.index("Saturday")


def day_type(day: ColumnOrName) -> Column:
    """Label a date ``Weekend`` or ``Weekday``."""
    return F.when(is_weekend(day), "Weekend").otherwise("Weekday")


def wall_clock_micros(local_time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock microseconds since 1970-01-01."""
    elapsed = as_column(local_time) - wall_clock(date(1970, 1, 1))
    return (elapsed.cast("decimal(18, 6)") * to_micros(SECOND)).cast("long")


def as_datetime(moment: date) -> datetime:
    """Convert a date to a datetime at midnight; return a datetime unchanged."""
    if isinstance(moment, datetime):
        return moment
    return datetime(moment.year, moment.month, moment.day)


def as_utc(moment: date) -> datetime:
    """Convert to a UTC datetime; naive values are assumed to be in UTC."""
    moment = as_datetime(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: date) -> Column:
    """Create a timestamp literal; naive values are assumed to be in UTC."""
    return F.lit(as_utc(moment))


def wall_clock(moment: date) -> Column:
    """Create a ``timestamp_ntz`` literal, ignoring any offset."""
    return F.lit(as_datetime(moment).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
