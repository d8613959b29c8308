"""Warning and alert rules for predicted peaks. The rules accept any table of forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import clamp, positive_part
from loadloom.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    to_micros,
    slot_of_day,
    utc_hour,
)
from loadloom.plans.skew import lookup_join

INTERVAL_COLUMNS = ("meter_id", "interval_index", "start_hour", "end_hour")
PREDICTED_COLUMNS = ("predicted_amount", "predicted_hour", "total_predicted_peak")
FORECAST_COLUMNS = (*INTERVAL_COLUMNS, "as_of", "base_threshold", *PREDICTED_COLUMNS)
WARNING_COLUMNS = (*PREDICTED_COLUMNS, "minutes_until_peak", "is_warning")

NOTICE_MINUTES = 30
ALERT_MINUTES = (30, 45)


def with_warnings(
    forecasts: DataFrame, notice_minutes: int = NOTICE_MINUTES
) -> DataFrame:
    """Keep the intervals that have not ended at ``as_of``, and add the warning columns.

    The peak time is ``predicted_hour`` floored to the hour, on the next day if that has passed. A
    peak is flagged if it is at least ``notice_minutes`` ahead and falls within its own interval.
    """
    hour = F.col("predicted_hour")
    peak_minute = F.floor(clamp(hour, 0, 23)) * 60
    lead_minutes = F.pmod(
        peak_minute - slot_of_day("as_of", MINUTE), F.lit(DAY // MINUTE)
    )
    in_interval = (F.col("start_hour") <= hour) & (hour < F.col("end_hour"))
    return forecasts.filter(F.col("end_hour") > utc_hour("as_of")).withColumns(
        {
            "total_predicted_peak": F.col("base_threshold")
            + positive_part("predicted_amount"),
            "minutes_until_peak": lead_minutes.cast("int"),
            "is_warning": (lead_minutes >= notice_minutes) & in_interval,
        }
    )


def filter_peak_warnings(
    forecasts: DataFrame, notice_minutes: int = NOTICE_MINUTES
) -> DataFrame:
    """Keep only the warnings, with predictions rounded to two decimals (half to even)."""
    warnings_df = with_warnings(forecasts, notice_minutes).filter("is_warning")
    # Round to 9 decimals first to restore exact ties lost to floating-point summation error.
    rounded_cols = [
        F.bround(F.round(name, 9), 2).alias(name) for name in PREDICTED_COLUMNS
    ]
    return warnings_df.select(
        *INTERVAL_COLUMNS, "as_of", *rounded_cols, "minutes_until_peak"
    )


def find_due_alerts(
    checks: DataFrame,
    forecasts: DataFrame,
    minutes_ahead: tuple[int, int] = ALERT_MINUTES,
) -> DataFrame:
    """Join each ``meter_id`` and ``check_time`` to the peaks due in the ``minutes_ahead`` range."""
    return filter_due_forecasts(
        lookup_join(checks, forecasts, ["meter_id"], "inner"), minutes_ahead
    )


def filter_due_forecasts(
    forecasts: DataFrame, minutes_ahead: tuple[int, int] = ALERT_MINUTES
) -> DataFrame:
    """Keep the forecasts whose lead time from ``check_time`` is in the ``minutes_ahead`` range.

    The peak time is ``predicted_hour`` floored to the minute, on the UTC date of ``check_time``.
    """
    hour = F.col("predicted_hour")
    peak_minute = F.floor(hour) * 60 + F.floor((hour - F.floor(hour)) * 60)
    peak_micros = F.unix_micros(
        floor_time("check_time", DAY)
    ) + peak_minute * to_micros(MINUTE)
    lead_minutes = (peak_micros - F.unix_micros("check_time")) / to_micros(MINUTE)
    return (
        forecasts.filter((hour >= 0) & (hour < 24))
        .filter(lead_minutes.between(*minutes_ahead))
        .withColumns(
            {
                "peak_time": F.timestamp_micros(peak_micros),
                "minutes_ahead": lead_minutes.cast("int"),
            }
        )
    )
