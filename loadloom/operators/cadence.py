"""Sampling interval and regularity analysis for time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from loadloom.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    wall_clock_micros,
)
from loadloom.plans.ordered import with_lookback
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, UNIT_ENERGY, SeriesColumns

_BLOCK_DURATION = timedelta(days=90)
_WORD_BITS = 64


def infer_cadence(
    readings: DataFrame, series: SeriesColumns = UNIT_ENERGY
) -> DataFrame:
    """Check whether each series is regular: at least three rows at a constant, positive interval.

    No sort is needed. The row count and time span determine the only possible step, and a series is
    regular if and only if it fills every slot of that grid. Filled slots are tracked in a bitmap.
    """
    key = series.key
    timestamps = _to_epoch_micros(readings, series)
    span = F.max("at") - F.min("at")
    step_count = F.count("*") - 1
    divides_evenly = (step_count >= 2) & (span > 0) & (F.try_mod(span, step_count) == 0)
    grids = materialize(
        timestamps.groupBy(key).agg(
            F.count("*").alias("point_count"),
            F.min("at").alias("origin"),
            F.when(
                divides_evenly, floor_div(span, F.greatest(step_count, F.lit(1)))
            ).alias("step"),
        )
    )
    offset = F.col("at") - F.col("origin")
    slot_index = floor_div(offset, F.col("step"))
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot_index % _WORD_BITS).cast("int")
    )
    filled_counts = (
        lookup_join(timestamps, grids, [key])
        .filter(offset % F.col("step") == 0)
        .groupBy(key, floor_div(slot_index, _WORD_BITS))
        .agg(F.bit_or(slot_bit).alias("bits"))
        .groupBy(key)
        .agg(F.sum(F.bit_count("bits")).alias("filled"))
    )
    is_regular = F.equal_null("filled", "point_count")
    return grids.join(filled_counts, key, "left").select(
        key,
        "point_count",
        is_regular.alias("is_regular"),
        F.when(is_regular, F.col("step") / to_micros(SECOND)).alias("step_seconds"),
    )


def time_steps(readings: DataFrame, series: SeriesColumns = HOURLY_LOAD) -> DataFrame:
    """Return each row's key and ``step_micros`` since the previous row (null for the first)."""
    return with_lookback(
        _to_epoch_micros(readings, series),
        series.key,
        ["at"],
        period=floor_div("at", to_micros(_BLOCK_DURATION)),
        rows=1,
        columns=lambda window: {"step_micros": F.col("at") - F.lag("at").over(window)},
    ).drop("at")


def cadence_histogram(
    readings: DataFrame, num_bins: int = 50, series: SeriesColumns = HOURLY_LOAD
) -> DataFrame:
    """Count each meter's time steps in equal-width bins between its minimum and maximum step.

    If all steps are equal, the range is padded by 30 seconds on each side. Empty bins are omitted.
    """
    step_counts = (
        time_steps(readings, series).dropna().groupBy(series.key, "step_micros").count()
    )
    # Window partitions stay small: a meter's steps sum to its time span, so few can be distinct.
    meter_window = Window.partitionBy(series.key)
    min_step = F.min("step_micros").over(meter_window)
    max_step = F.max("step_micros").over(meter_window)
    padding = F.when(min_step == max_step, to_micros(MINUTE) // 2).otherwise(0)
    with_range = step_counts.withColumns(
        {"low": min_step - padding, "span": max_step - min_step + 2 * padding}
    )

    offset = (F.col("step_micros") - F.col("low")).cast("decimal(20, 0)")
    bin_index = floor_div(offset * num_bins, F.col("span"))
    bin_edges = {
        name: (F.col("low") + (F.col("bin_index") + i) * (F.col("span") / num_bins))
        / to_micros(MINUTE)
        for i, name in enumerate(["bin_from_minutes", "bin_to_minutes"])
    }
    return (
        with_range.withColumn(
            "bin_index", F.least(bin_index, F.lit(num_bins - 1)).cast("int")
        )
        .withColumns(bin_edges)
        .groupBy(series.key, "bin_index", *bin_edges)
        .agg(F.sum("count").alias("step_count"))
    )


def _to_epoch_micros(readings: DataFrame, series: SeriesColumns) -> DataFrame:
    is_ntz = isinstance(readings.schema[series.time].dataType, TimestampNTZType)
    epoch_micros = (
        wall_clock_micros(series.time) if is_ntz else F.unix_micros(series.time)
    )
    return series.points(readings).select(series.key, epoch_micros.alias("at"))
