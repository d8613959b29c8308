"""Morphological decomposition of daily 15-minute load into high- and low-frequency modes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.numbers import positive_part
from loadloom.functions.times import DAY, QUARTER_HOUR, slot_of_day, utc_date
from loadloom.plans.blocks import map_sorted_groups, mark_group_starts
from loadloom.plans.workspace import materialize
from loadloom.schemas import MINUTE_POWER

SLOTS_PER_DAY = DAY // QUARTER_HOUR
MODE_COUNT = 3
ENVELOPE_SLOTS = 8

_DAY_KEYS = ["meter_id", "reading_date"]


def morphological_modes(
    slots: DataFrame,
    modes: int = MODE_COUNT,
    envelope_slots: int = ENVELOPE_SLOTS,
    *,
    per_day: bool = False,
) -> DataFrame:
    """Decompose each day that has non-null power in every 15-minute slot of :func:`slot_means`.

    Each pass smooths the signal to the midline of its rolling maximum and minimum, and extracts
    the difference as a mode. ``mode1``, ``mode2``, ... and ``residual`` sum to ``slot_power``.
    ``pos1``, ... and ``neg1``, ... are the positive and negative parts of each mode. Extra columns
    are passed through.

    With ``per_day``, return one row per meter and day, with array columns in slot order. This
    avoids a window operation per pass and is useful for callers that aggregate by day.
    """
    day_window = Window.partitionBy(*_DAY_KEYS)
    lookback = envelope_slots // 2
    frame = day_window.orderBy("slot_index").rowsBetween(
        -lookback, envelope_slots - lookback - 1
    )
    midline = (F.max("_signal").over(frame) + F.min("_signal").over(frame)) / 2
    extra_cols = slots.drop(
        "meter_id", "slot_start", "reading_count", MINUTE_POWER.value
    ).columns
    day_slots = (materialize(slots) if per_day else slots).select(
        "meter_id",
        utc_date("slot_start").alias("reading_date"),
        slot_of_day("slot_start", QUARTER_HOUR).alias("slot_index"),
        F.col(MINUTE_POWER.value).alias("slot_power"),
        *extra_cols,
    )
    if per_day:
        return _decompose_days(
            day_slots, modes, range(-lookback, envelope_slots - lookback)
        )
    init_cols = {
        "_filled": F.count("slot_power").over(day_window),
        "_signal": F.col("slot_power"),
    }
    df = day_slots.withColumns(init_cols).filter(F.col("_filled") == SLOTS_PER_DAY)
    mode_numbers = range(1, modes + 1)
    for mode_number in mode_numbers:
        df = df.withColumns(
            {f"mode{mode_number}": F.col("_signal") - midline, "_signal": midline}
        )
    return (
        df.withColumn("residual", F.col("_signal"))
        .withColumns({f"pos{n}": positive_part(f"mode{n}") for n in mode_numbers})
        .withColumns(
            {f"neg{n}": positive_part(-F.col(f"mode{n}")) for n in mode_numbers}
        )
        .drop("_filled", "_signal")
    )


def _decompose_days(df: DataFrame, modes: int, envelope: range) -> DataFrame:
    mode_numbers = range(1, modes + 1)
    component_cols = [f"mode{n}" for n in mode_numbers] + ["residual"]
    component_cols += [f"{sign}{n}" for sign in ("pos", "neg") for n in mode_numbers]
    slots = df.withColumns(dict.fromkeys(component_cols, F.lit(None).cast("double")))
    arrays = [
        F.array(name, F.lit(None)).alias(name)
        for name in slots.drop(*_DAY_KEYS).columns
    ]
    decompose = partial(_decompose_batch, modes, envelope, slots.columns)
    schema = slots.select(*_DAY_KEYS, *arrays).schema
    return map_sorted_groups(
        df, _DAY_KEYS, ["slot_index"], df.count(), decompose, schema
    )


@np.errstate(invalid="ignore", over="ignore")
def _decompose_batch(
    modes: int, envelope: range, names: list[str], rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Decompose sorted slots into one row per complete day. Days must not span batches."""
    day_ids = mark_group_starts(rows, _DAY_KEYS).cumsum() - 1
    is_complete = (
        np.bincount(day_ids, np.asarray(rows["slot_power"].is_valid())) == SLOTS_PER_DAY
    )
    rows = rows.filter(is_complete[day_ids])
    sizes = np.bincount(day_ids)[is_complete]
    offsets = np.append(0, sizes.cumsum())
    window_idx = np.add.outer(envelope, np.arange(len(rows)))
    window_idx = window_idx.clip(
        offsets[:-1].repeat(sizes), offsets[1:].repeat(sizes) - 1
    )

    signal = np.asarray(rows["slot_power"], float)
    valid = np.asarray(rows["slot_power"].is_valid())
    mode_arrays = []
    positive_parts = []
    negative_parts = []
    for _ in range(modes):
        rolling_max = np.where(valid, signal, -np.inf)[window_idx].max(axis=0)
        rolling_min = np.where(valid, signal, np.inf)[window_idx].min(axis=0)
        midline = (rolling_max + rolling_min) / 2
        mode = signal - midline
        mode_arrays.append(pa.array(mode, mask=~valid))
        positive_parts.append(np.where(~valid | (mode <= 0), 0.0, mode))
        negative_parts.append(np.where(~valid | (mode >= 0), 0.0, -mode))
        signal = midline
        valid = valid[window_idx].any(axis=0)
    components = [
        *mode_arrays,
        pa.array(signal, mask=~valid),
        *positive_parts,
        *negative_parts,
    ]
    columns = [*rows.drop_columns(_DAY_KEYS).columns, *components]
    arrays = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), column) for column in columns
    ]
    return pa.record_batch(
        [*rows.select(_DAY_KEYS).take(offsets[:-1]).columns, *arrays], names=names
    )
