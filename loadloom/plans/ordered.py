"""Order-dependent calculations that avoid processing a whole series in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName
from loadloom.plans.skew import (
    CHUNK_ID,
    apply_by_group_size,
    split_into_even_chunks,
    split_into_chunks,
    get_shuffle_partitions,
)

_PERIOD = "_period"
_IS_OVERLAP = "_borrowed"
# Return type of :func:`position_in_series` when the period is a 64-bit integer.
POSITION_TYPE = f"struct<{_PERIOD}: bigint, {CHUNK_ID}: int, row: int>"


def prepend_key_hash(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prefix window partition keys with their hash to speed up the window's sort.

    Spark sorts fastest on the first eight bytes of the first key, but ids and links share a prefix.
    """
    return [F.xxhash64(*keys), *keys]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first ``n`` rows by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit on the map side, so a task shuffles at most ``n`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``precedence`` values for each key; nulls rank lowest."""
    order = [F.desc_nulls_last(name) for name in precedence]
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def with_lookback(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    period: Column,
    rows: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``rows`` rows in each key's series.

    The series is partitioned into blocks, one per ``period`` (a number that is non-decreasing in
    ``order``, such as the day) and several for a skewed period. Each block is padded with overlap
    rows from preceding blocks, so the result matches a single window over the whole series.

    ``order`` is ascending with nulls last. Tied rows must have equal values in the columns that the
    window reads. ``columns`` builds the new columns from the ordered window.
    """
    ascending = [F.asc_nulls_last(name) for name in order]
    blocks = apply_by_group_size(
        df.withColumn(_PERIOD, period),
        [key, _PERIOD],
        # Use a non-literal zero; the optimizer would constant-fold a literal into the partitioning.
        ordinary=lambda subset: subset.withColumn(
            CHUNK_ID, F.col(_PERIOD).isNull().cast("int")
        ),
        crowded=lambda subset: split_into_even_chunks(subset, [key, *ascending]),
    )
    # The overlap rows reuse the blocks' exchange and are then co-partitioned with the blocks, so
    # the window over their union needs no additional shuffle.
    partitioning = get_shuffle_partitions(df), key, _PERIOD, CHUNK_ID
    blocks = blocks.repartition(*partitioning)
    overlap = _get_overlap_rows(blocks, key, order, rows).repartition(*partitioning)
    block_window = Window.partitionBy(*prepend_key_hash([key, _PERIOD, CHUNK_ID]))
    window = block_window.orderBy(*ascending, F.desc(_IS_OVERLAP))
    return (
        blocks.withColumn(_IS_OVERLAP, F.lit(False))
        .unionByName(overlap.withColumn(_IS_OVERLAP, F.lit(True)))
        .withColumns(dict(columns(window)))
        .filter(~F.col(_IS_OVERLAP))
        .drop(_PERIOD, CHUNK_ID, _IS_OVERLAP)
    )


def position_in_series(window: WindowSpec) -> Column:
    """Return a strictly increasing position, even among duplicates, for :func:`with_lookback`."""
    return F.struct(_PERIOD, CHUNK_ID, F.row_number().over(window).alias("row"))


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows; 0 for the first row."""
    partials = _with_prefix_aggregates(df, keys, order, value, F.sum)
    total = F.coalesce("_carried", F.lit(0)) + F.coalesce("_within", F.lit(0))
    return partials.select(*df.columns, total.alias(name))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows; null for the first row."""
    partials = _with_prefix_aggregates(df, keys, order, value, F.max)
    return partials.select(*df.columns, F.greatest("_carried", "_within").alias(name))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    numbered = with_preceding_sum(df, keys, order, F.lit(1), name)
    return numbered.withColumn(name, F.col(name) + 1)


def _with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    agg_func: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """Aggregate preceding rows in the same chunk (``_within``) and prior chunks (``_carried``)."""

    def preceding_window(
        group_keys: Sequence[str], sort_keys: Sequence[ColumnOrName]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*group_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    chunk_keys = [*keys, CHUNK_ID]
    chunks = split_into_chunks(df, [*keys, *order])
    chunk_prefixes = (
        chunks.groupBy(*chunk_keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            *chunk_keys,
            agg_func("_total")
            .over(preceding_window(keys, [CHUNK_ID]))
            .alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    row_prefixes = chunks.withColumn(
        "_within", agg_func(value).over(preceding_window(chunk_keys, order))
    )
    # Only a chunk's first group can start earlier, so at most one row per partition is broadcast.
    return row_prefixes.join(F.broadcast(chunk_prefixes), chunk_keys, "left")


def _get_overlap_rows(
    blocks: DataFrame, key: str, order: Sequence[str], rows: int
) -> DataFrame:
    """Return the ``rows`` rows (or up to twice as many) preceding each block, keyed to that block.

    Only the tail of each block is used. After a short block, earlier tails are included as well.
    """
    block_keys = [key, _PERIOD, CHUNK_ID]
    payload = F.struct(*[name for name in blocks.columns if name not in block_keys])
    tails = (
        top_n_per_group(
            blocks,
            block_keys,
            [F.desc_nulls_first(name) for name in order],
            rows,
            "_from_end",
        )
        .groupBy(*block_keys)
        .agg(F.collect_list(payload).alias("_tail"))
    )
    series_window = Window.partitionBy(key).orderBy(_PERIOD, CHUNK_ID)
    lookback_window = (
        Window.partitionBy(key).orderBy("_tail_rows_so_far").rangeBetween(1 - rows, 0)
    )
    return (
        tails.select(
            key,
            "_tail",
            F.lead(F.struct(_PERIOD, CHUNK_ID)).over(series_window).alias("_next"),
            F.sum(F.size("_tail")).over(series_window).alias("_tail_rows_so_far"),
        )
        .withColumn("_lent", F.flatten(F.collect_list("_tail").over(lookback_window)))
        .filter(F.col("_next").isNotNull())
        .select(key, "_next.*", F.inline("_lent"))
    )
