"""Feature engineering for the peak forecaster: load and temperature lags, and peak labels."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.numbers import (
    stable_stddev,
    peak_sort_key,
    stable_mean,
    time_of_peak,
)
from loadloom.functions.times import (
    DAY,
    HOUR,
    to_micros,
    shift_time,
    floor_slot,
    utc_date,
    utc_hour,
)
from loadloom.operators.intervals import assign_intervals, peak_amount
from loadloom.plans.blocks import map_sorted_groups, mark_group_starts
from loadloom.plans.ordered import (
    POSITION_TYPE,
    position_in_series,
    deduplicate_by_precedence,
    with_lookback,
)
from loadloom.plans.skew import apply_by_group_size, lookup_join, skew_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, SeriesColumns

ROWS_PER_DAY = 24
# At this block size, the overlap needed for the weekly lag is under 5% of a block's rows.
_BLOCK_DURATION = 180 * DAY
# The initial lookback is the longest lag plus this margin. Each retry multiplies it by this factor.
_TAIL_MARGIN, _WIDENING = 3 * DAY, 4
# Grouping key for computing the peak hour.
_DAILY_INTERVAL_KEY = ["meter_id", "_date", "interval_index"]


class Lag(NamedTuple):
    """A lag feature, defined by its source ``column`` and its offset in ``rows``."""

    column: str
    rows: int


def build_row_lags(
    days: int = 3, week: bool = True, temperature: bool = True
) -> dict[str, Lag]:
    """Build named lags: ``days`` daily load lags, two for temperature, and a weekly lag of each."""
    weekly = [7] if week else []
    load_days = [*range(1, days + 1), *weekly]
    temperature_days = [1, 2, *weekly] if temperature else []
    return {
        **{f"lag{d}_import": Lag("energy_import", d * ROWS_PER_DAY) for d in load_days},
        **{
            f"lag{d}_temp": Lag("air_temperature", d * ROWS_PER_DAY)
            for d in temperature_days
        },
    }


def interval_features(
    history: DataFrame,
    intervals: DataFrame,
    lags: Mapping[str, Lag],
    scope: str = "meter_id",
    *,
    is_stored: bool = False,
) -> DataFrame:
    """Build the training table from hourly readings and their intervals with thresholds.

    Readings outside every interval are dropped first. Lags are row offsets that ignore time gaps,
    and rows with a missing lag are dropped. The targets are ``peak_amount``, the row's excess over
    the threshold, and ``peak_hour``, the hour of maximum load per meter, date and interval.
    ``place`` is the sort key within a meter. ``scope`` is the join key for ``intervals``.

    Meters that fit in one task get their lags and targets in a single shuffle. Set ``is_stored``
    if ``history`` is cheap to scan twice, to avoid materializing those meters' rows.
    """
    key, time, load = HOURLY_LOAD.names
    points = _select_load_points(history, lags, scope)
    stored = (
        points if is_stored else _materialize_interval_rows(points, intervals, scope)
    )

    def ensure_interval_columns(rows: DataFrame) -> DataFrame:
        return _with_interval_columns(rows, intervals, scope) if is_stored else rows

    def process_small_groups(rows: DataFrame) -> DataFrame:
        rows, batch_func = ensure_interval_columns(rows), partial(
            _compute_batch_features, lags
        )
        dtypes = {name: rows.schema[lag.column].dataType for name, lag in lags.items()}
        dtypes |= {"place": "int", "peak_hour": "int"}
        schema_df = rows.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
        )
        position = F.struct(floor_slot(time, _BLOCK_DURATION), F.lit(0), "place").cast(
            POSITION_TYPE
        )
        labelled = map_sorted_groups(
            rows, [key], [time, load], stored.count(), batch_func, schema_df.schema
        )
        return labelled.withColumn("place", position)

    def process_skewed_groups(rows: DataFrame) -> DataFrame:
        rows = materialize(ensure_interval_columns(rows))
        return _join_peak_hour(with_lags(rows, lags), rows)

    return _drop_incomplete_rows(
        apply_by_group_size(
            stored, [key], ordinary=process_small_groups, crowded=process_skewed_groups
        ),
        lags,
    )


def build_features_from_lagged(
    lagged: DataFrame, intervals: DataFrame, lags: Mapping[str, Lag]
) -> DataFrame:
    """Build :func:`interval_features` from the output of :func:`with_lags`."""
    rows = _materialize_interval_rows(lagged, intervals, "meter_id")
    labelled = apply_by_group_size(
        rows,
        _DAILY_INTERVAL_KEY,
        ordinary=_with_peak_hour,
        crowded=lambda df: _join_peak_hour(df, df),
    )
    return _drop_incomplete_rows(labelled, lags)


def get_latest_features(
    history: DataFrame,
    intervals: DataFrame,
    requested_keys: DataFrame,
    lags: Mapping[str, Lag],
    scope: str = "meter_id",
) -> DataFrame:
    """Return the latest :func:`interval_features` row per meter and interval in ``requested_keys``.

    Only the tail of each meter's history is processed, slightly more than the longest lag needs.
    Lags computed there are either correct or null, so the last complete row is the right result.
    The lookback is expanded iteratively, only for meters that still have no such row.
    """
    keys = ["meter_id", "interval_index"]
    time = F.col(HOURLY_LOAD.time)
    points = _select_load_points(history, lags, scope)
    bounds = points.groupBy("meter_id").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last")
    )
    pending = materialize(requested_keys.select(*keys).join(bounds, "meter_id"))
    lookback = max(lag.rows for lag in lags.values()) * HOUR + _TAIL_MARGIN
    results = []
    while not results or not pending.isEmpty():
        cutoff = shift_time("_last", -lookback)
        cutoffs = materialize(
            pending.select("meter_id", cutoff.alias("_from")).distinct()
        )
        # Also filter on a literal bound so that predicate pushdown can skip files.
        min_cutoff = cutoffs.agg(F.unix_micros(F.min("_from"))).first()[0]
        recent = points.filter(
            time >= F.timestamp_micros(F.lit(min_cutoff).cast("long"))
        )
        tail = lookup_join(
            recent, cutoffs, ["meter_id"], "left_semi", time >= F.col("_from")
        )
        complete = with_lags(
            _materialize_interval_rows(tail, intervals, scope), lags
        ).dropna(subset=list(lags))
        latest = deduplicate_by_precedence(complete, keys, ["place"]).drop(
            "_date", "peak_amount"
        )
        results.append(materialize(latest.join(pending, keys, "left_semi")))
        expandable = pending.filter(F.col("_first") < cutoff)
        pending = materialize(expandable.join(results[-1], keys, "left_anti"))
        lookback = lookback * _WIDENING
    return reduce(DataFrame.union, results)


def with_lags(rows: DataFrame, lags: Mapping[str, Lag]) -> DataFrame:
    """Add the lag columns and the ``place`` sort key, ordering each meter by time and then load."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {**_build_lag_columns(lags, window), "place": position_in_series(window)}

    key, time, load = HOURLY_LOAD.names
    return with_lookback(
        rows,
        key,
        [time, load],
        period=floor_slot(time, _BLOCK_DURATION),
        rows=max(lag.rows for lag in lags.values()),
        columns=build_window_columns,
    )


def compute_time_based_lags(
    readings: DataFrame, days: Sequence[int] = (1, 2, 3, 7)
) -> DataFrame:
    """For each offset in ``days``, add the meter's maximum load exactly that many days earlier."""
    key, time, load = HOURLY_LOAD.names
    points = HOURLY_LOAD.points(readings)
    shifts = [
        F.struct(F.lit(d).alias("days"), shift_time(time, d * DAY).alias(time))
        for d in days
    ]
    shifted = points.filter(F.col(load).isNotNull()).select(
        key, load, F.inline(F.array(*shifts))
    )
    lags = [
        F.max(F.when(F.col("days") == d, F.col(load))).alias(f"lag{d}_import")
        for d in days
    ]
    return skew_join(points, shifted.groupBy(key, time).agg(*lags), [key, time])


def compute_scaling_stats(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``group_rows`` and each column's mean and population standard deviation per group."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("group_rows"),
        *[stable_mean(name).alias(f"{name}_mean") for name in columns],
        *[stable_stddev(name, sample=False).alias(f"{name}_std") for name in columns],
    )


def standardize(name: str) -> Column:
    """Return a column's z-score using :func:`compute_scaling_stats`, or 0 if it is constant."""
    return F.coalesce(
        F.try_divide(F.col(name) - F.col(f"{name}_mean"), f"{name}_std"), F.lit(0.0)
    )


def with_scaled(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_scaled`` for each of ``columns``, standardized within its group."""
    rows = materialize(rows)
    return lookup_join(rows, compute_scaling_stats(rows, keys, columns), keys).select(
        *rows.columns, *[standardize(name).alias(f"{name}_scaled") for name in columns]
    )


def _select_load_points(
    history: DataFrame, lags: Mapping[str, Lag], scope: str
) -> DataFrame:
    extra_cols = sorted(
        {scope, *[lag.column for lag in lags.values()]} - set(HOURLY_LOAD.names)
    )
    return HOURLY_LOAD.points(history, *extra_cols)


def _materialize_interval_rows(
    rows: DataFrame, intervals: DataFrame, scope: str
) -> DataFrame:
    return materialize(_with_interval_columns(rows, intervals, scope))


def _with_interval_columns(
    rows: DataFrame, intervals: DataFrame, scope: str
) -> DataFrame:
    _, time, load = HOURLY_LOAD.names
    assigned = assign_intervals(rows, intervals, SeriesColumns(scope, time, load))
    new_cols = (
        "interval_index",
        utc_date(time).alias("_date"),
        peak_amount().alias("peak_amount"),
    )
    return assigned.select(*rows.columns, *new_cols)


def _compute_batch_features(
    lags: Mapping[str, Lag], rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Add lags, row number and peak hour to a sorted batch that holds all rows of its meters."""
    key, time, load = HOURLY_LOAD.names
    index = np.arange(len(rows), dtype=np.int32)
    index_in_group = index - np.maximum.accumulate(
        index * mark_group_starts(rows, [key])
    )
    for name, lag in lags.items():
        source_indices = pa.array(index - lag.rows, mask=index_in_group < lag.rows)
        rows = rows.append_column(name, rows[lag.column].take(source_indices))

    interval_ids = (
        rows["interval_index"]
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    day_ids = mark_group_starts(rows, [key, "_date"]).cumsum()
    group_ids = (
        pa.array(day_ids * len(rows) + interval_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    loads = np.asarray(rows[load], float)
    max_loads = np.full(len(rows), -np.inf)
    np.fmax.at(max_loads, group_ids, loads)
    peak_indices = np.flatnonzero(loads == max_loads[group_ids])
    first_peak_micros = np.full(len(rows), to_micros(DAY))
    micros_of_day = rows[time].cast(pa.int64()).to_numpy()[peak_indices] % to_micros(
        DAY
    )
    np.minimum.at(first_peak_micros, group_ids[peak_indices], micros_of_day)
    hours = first_peak_micros[group_ids] // to_micros(HOUR)
    peak_hour = pa.array(hours, pa.int32(), mask=hours == DAY // HOUR)
    return rows.append_column("place", pa.array(index_in_group + 1)).append_column(
        "peak_hour", peak_hour
    )


def _build_lag_columns(
    lags: Mapping[str, Lag], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.lag(lag.column, lag.rows).over(window) for name, lag in lags.items()
    }


def _with_peak_hour(rows: DataFrame) -> DataFrame:
    """Add the peak hour using a window. Each (meter, date, interval) group must fit in one task."""
    key, time, load = HOURLY_LOAD.names
    window = Window.partitionBy(F.xxhash64(key), *_DAILY_INTERVAL_KEY)
    peak = F.min(peak_sort_key(load, time)).over(window)
    return rows.withColumn("peak_hour", utc_hour(peak["time"]))


def _join_peak_hour(lagged: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute peak hours from ``rows`` and join them to ``lagged``. Handles groups of any size."""
    _, time, load = HOURLY_LOAD.names
    peaks = rows.groupBy(*_DAILY_INTERVAL_KEY).agg(
        utc_hour(time_of_peak(load, time)).alias("peak_hour")
    )
    return skew_join(lagged, peaks, _DAILY_INTERVAL_KEY)


def _drop_incomplete_rows(labelled: DataFrame, lags: Mapping[str, Lag]) -> DataFrame:
    return labelled.dropna(subset=list(lags)).drop("_date")
