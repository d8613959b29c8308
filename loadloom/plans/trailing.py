"""Rolling mean and standard deviation over wide trailing windows, at a constant cost per row.

A sliding window would re-aggregate the whole frame for every row. Instead, time is split into
blocks as long as the frame, so that each frame is the *tail* (suffix) of one block followed by the
*head* (prefix) of the next. Heads and tails are running aggregates, merged with the pairwise
formula of Chan, Golub and LeVeque. Values are never subtracted from a running sum, so a spike
leaves no residual rounding error after it exits the frame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.numbers import stable_stddev, stable_mean
from loadloom.functions.times import floor_div
from loadloom.plans.ordered import prepend_key_hash
from loadloom.plans.skew import (
    CHUNK_ID,
    apply_by_group_size,
    split_into_even_chunks,
    lookup_join,
)
from loadloom.schemas import SeriesColumns


def trailing_moments(
    df: DataFrame,
    series: SeriesColumns,
    *,
    position: Column,
    width: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics over ``(time - width, time]`` for each distinct timestamp of a series.

    ``position`` is the time as an integer. ``width`` uses the same unit and may differ between
    series. The result contains the key, the time, ``value_count``, ``rolling_mean``, the sample
    standard deviation ``rolling_std``, and the per-series constant columns listed in ``keep``.
    """
    key, time, value = series.names
    block_keys = [key, "_block"]
    is_head = F.col("_own")
    # Each row contributes to the heads of its own block (1) and the tails of the next (0). Ordered
    # by ``_turn``, a frame consists of the head rows up to the current row and the tail rows after it.
    exploded = (
        df.withColumns({"_at": position, "_width": width})
        .withColumn("_own", F.explode(F.lit([0, 1])))
        .select(
            key,
            time,
            *keep,
            (floor_div("_at", F.col("_width")) + 1 - is_head).alias("_block"),
            (F.pmod("_at", "_width") * 2 + is_head).alias("_turn"),
            F.when(is_head == 1, F.col(value)).alias("_head"),
            F.when(is_head == 0, F.col(value)).alias("_tail"),
        )
    )
    scanned = apply_by_group_size(
        exploded,
        block_keys,
        ordinary=lambda rows: _scan_moments(rows, block_keys),
        crowded=lambda rows: _scan_moments_in_chunks(rows, block_keys),
    )
    return scanned.withColumn("_frame", _merge("_tail", "_head")).select(
        key,
        time,
        F.coalesce("_frame.n", F.lit(0)).alias("value_count"),
        F.col("_frame.mean").alias("rolling_mean"),
        F.sqrt(F.try_divide("_frame.squares", F.col("_frame.n") - 1)).alias(
            "rolling_std"
        ),
        *keep,
    )


def _scan_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running ``_head`` and ``_tail`` moments per group, one row per head timestamp."""
    forward = Window.partitionBy(*prepend_key_hash(keys)).orderBy("_turn")
    backward = forward.orderBy(F.desc("_turn"))

    def running_moments(name: str, window: WindowSpec) -> Column:
        n, mean, variance, max_value = (
            aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
            for aggregate in (F.count, F.avg, F.var_pop, F.max)
        )
        return _moments(
            n, F.when(variance == 0, max_value).otherwise(mean), variance * n
        )

    scanned = df.withColumns(
        {
            "_head": running_moments("_head", forward),
            "_tail": running_moments("_tail", backward),
            "_next_turn": F.lead("_turn").over(forward),
        }
    )
    return _keep_last_per_sort_key(scanned).filter(F.col("_turn") % 2 == 1)


def _scan_moments_in_chunks(df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Scan each chunk of a skewed block, then merge in the totals of earlier and later chunks."""
    chunk_keys = [*block_keys, CHUNK_ID]
    chunks = split_into_even_chunks(df, [*block_keys, "_turn"])

    def aggregate_moments(name: str) -> Column:
        n = F.count(name)
        stddev = stable_stddev(name, sample=False)
        return _moments(n, stable_mean(name), stddev * stddev * n).alias(name)

    forward = Window.partitionBy(*block_keys).orderBy(CHUNK_ID)
    boundary_moments = (
        chunks.groupBy(*chunk_keys)
        .agg(
            aggregate_moments("_head"),
            aggregate_moments("_tail"),
            F.min("_turn").alias("_first_turn"),
        )
        .select(
            *chunk_keys,
            _merge_preceding_moments("_head", forward).alias("_before"),
            _merge_preceding_moments("_tail", forward.orderBy(F.desc(CHUNK_ID))).alias(
                "_after"
            ),
            F.lead("_first_turn").over(forward).alias("_next_turn"),
        )
    )
    merged_moments = {
        "_head": _merge("_before", "_head"),
        "_tail": _merge("_tail", "_after"),
    }
    scanned = _keep_last_per_sort_key(
        lookup_join(_scan_moments(chunks, chunk_keys), boundary_moments, chunk_keys)
    )
    return scanned.withColumns(merged_moments).select(*df.columns)


def _keep_last_per_sort_key(df: DataFrame) -> DataFrame:
    return df.filter(~F.equal_null("_turn", "_next_turn")).drop("_next_turn")


def _moments(n: Column, mean: Column, m2: Column) -> Column:
    """Build a struct of count, mean and sum of squared deviations (M2); null if the count is zero."""
    return F.when(
        n > 0, F.struct(n.alias("n"), mean.alias("mean"), m2.alias("squares"))
    )


def _merge(left_name: str, right_name: str) -> Column:
    left, right = F.col(left_name), F.col(right_name)
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / n
    m2 = left["squares"] + right["squares"] + delta * delta * left["n"] * right_weight
    return F.coalesce(_moments(n, left["mean"] + delta * right_weight, m2), left, right)


def _merge_preceding_moments(name: str, window: WindowSpec) -> Column:
    """Merge the moments of all preceding rows in a window, centred on the first non-null mean."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    moments = F.col(name)
    reference_mean = F.first(moments["mean"], ignorenulls=True).over(running_window)
    delta = moments["mean"] - reference_mean
    n = F.sum(moments["n"]).over(preceding)
    mean_delta = F.sum(moments["n"] * delta).over(preceding) / n
    m2 = (
        F.sum(moments["squares"] + moments["n"] * delta * delta).over(preceding)
        - n * mean_delta * mean_delta
    )
    return _moments(n, reference_mean + mean_delta, F.greatest(m2, F.lit(0.0)))
