"""Skew-aware grouping and joins that choose a plan from sizes measured at runtime.

A *skewed* group has more rows than one task should hold. These functions eagerly run a small
count job, use Spark's standard plan for non-skewed groups, and distribute skewed groups across
many tasks. Both plans produce the same complete result.

Two session settings control the thresholds: ``spark.loadloom.maxGroupRows`` and
``spark.loadloom.maxBroadcastBytes``.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column
from loadloom.plans.workspace import materialize

MAX_GROUP_ROWS = "spark.loadloom.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.loadloom.maxBroadcastBytes"
DEFAULT_LIMITS = {MAX_GROUP_ROWS: 250_000, MAX_BROADCAST_BYTES: 64 * 1024 * 1024}

# Maximum number of skewed groups to track, each identified by a 64-bit key hash.
LISTED_GROUPS = 10_000
# Group sizes are estimated by sampling. A group at the size limit yields about this many rows.
SAMPLE_ROWS_AT_LIMIT = 1_000
# Long ranges are exploded in chunks of this many values.
RANGE_CHUNK_SIZE = 10_000
# Bytes per field, excluding variable-length data: its slot, null bit and padding.
FIELD_BYTES = 16
# Above this many keys per 64-bit word, a Bloom filter saturates and lets most rows pass.
KEYS_PER_FILTER_WORD = 32

CHUNK_ID = "_piece"
_ROW_ID = "_row_id"

Transform = Callable[[DataFrame], DataFrame]

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], *, ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``ordinary`` to non-skewed groups and ``crowded`` to skewed groups.

    ``crowded`` must be correct for groups of any size: it receives all rows if there are too many
    skewed groups to track.
    """
    skewed_hashes = _find_skewed_key_hashes(df, keys)
    if not skewed_hashes:
        return ordinary(df)
    if len(skewed_hashes) == LISTED_GROUPS:
        return crowded(df)
    is_skewed = F.xxhash64(*keys).isin(skewed_hashes)
    return ordinary(df.filter(~is_skewed)).unionByName(crowded(df.filter(is_skewed)))


def chunk_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of chunks for each key in ``df``; usable on any table with those keys."""
    return F.when(
        F.xxhash64(*keys).isin(_find_skewed_key_hashes(df, keys)),
        get_shuffle_partitions(df),
    ).otherwise(1)


def split_into_chunks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order_by`` into similar-sized chunks, numbered in :data:`CHUNK_ID`.

    Rows with equal sort keys share a chunk. Range boundaries are sampled, so the result is
    materialized to ensure that all consumers and retried tasks see the same chunks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(CHUNK_ID, F.spark_partition_id())
    )


def split_into_even_chunks(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Like :func:`split_into_chunks`, but ties, including duplicate rows, may span chunks."""
    return split_into_chunks(_with_row_ids(df), [*order_by, _ROW_ID]).drop(_ROW_ID)


def sort_with_salting(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Sort globally with nulls last, salting skewed sort keys to spread them across tasks.

    ``partition_by`` lists the output partition columns. They come first in the sort, in the
    order the writer expects, so that it does not sort again.
    """
    salted = apply_by_group_size(
        df,
        [*partition_by, *columns],
        ordinary=lambda rows: rows.withColumn(_ROW_ID, F.lit(0)),
        crowded=_with_row_ids,
    )
    return salted.orderBy(*partition_by, *map(F.asc_nulls_last, columns), _ROW_ID).drop(
        _ROW_ID
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and choose a join hint from its measured size, not Spark's estimate."""
    df = materialize(df)
    return df.hint("broadcast" if _is_broadcastable(df) else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a large table to a lookup, using a broadcast if it fits and :func:`skew_join` if not.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` is an additional join
    condition. The lookup is computed only once.
    """
    lookup = materialize(lookup)
    if _is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, where)
    return skew_join(rows, lookup.hint("merge"), keys, how, where)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` in which few rows match, avoiding a shuffle of the rest.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass it are joined. The filter is skipped if the keys would saturate it.
    """
    lookup = materialize(lookup)
    num_words = _get_limit(rows, MAX_BROADCAST_BYTES) // (2 * FIELD_BYTES)
    if _is_broadcastable(lookup) or lookup.count() > KEYS_PER_FILTER_WORD * num_words:
        return lookup_join(rows, lookup, keys, how)
    key_hash = F.xxhash64(*_cast_keys_like(rows, keys))
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    joined = lookup_join(
        rows.join(F.broadcast(bloom), might_match, "left_semi"), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    unmatched = rows.join(F.broadcast(bloom), might_match, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join two large tables, excluding the skewed keys of ``rows`` from the shuffle.

    The matching ``lookup`` rows are broadcast instead. If those are also too large, both sides
    get a new shuffle, the plan shape that adaptive query execution needs to split skewed partitions.
    """
    skewed_hashes = _find_skewed_key_hashes(rows, keys)
    if not skewed_hashes:
        return _join(rows, lookup, keys, how, where)
    is_skewed = F.xxhash64(*keys).isin(skewed_hashes)
    skewed_lookup = broadcast_if_small(
        lookup.filter(F.xxhash64(*_cast_keys_like(rows, keys)).isin(skewed_hashes))
    )
    return _join(rows.filter(~is_skewed), lookup, keys, how, where).unionByName(
        _join(rows.filter(is_skewed), skewed_lookup, keys, how, where)
    )


def explode_range(
    df: DataFrame, name: str, first: ColumnOrName, last: ColumnOrName
) -> DataFrame:
    """Explode each row into one per integer in ``[first, last]``, stored in column ``name``.

    Ranges are chunked and repartitioned first, so a huge range cannot overload one array or task.
    """
    first = as_column(first).cast("long")
    last = as_column(last).cast("long")
    chunks = df.filter(first <= last).withColumn(
        "_from", F.explode(F.sequence(first, last, F.lit(RANGE_CHUNK_SIZE)))
    )
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + (RANGE_CHUNK_SIZE - 1), last)
    )
    # Set the partition count, or AQE would coalesce partitions that are small before the explode.
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(name, F.explode(chunk_values)).drop("_from")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def _cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the key columns to their types in ``df``, so that equal keys have equal hashes."""
    return [F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]


def _find_skewed_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of the largest skewed groups.

    Sizes are estimated to within a few percent at the limit, and hashes may collide. Both can
    only affect which plan a group uses, never its result.
    """
    limit = _get_limit(df, MAX_GROUP_ROWS)
    fraction = min(1.0, SAMPLE_ROWS_AT_LIMIT / limit)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    )
    skewed = sample_counts.filter(F.col("count") > limit * fraction)
    return [row.key_hash for row in skewed.orderBy(F.desc("count")).take(LISTED_GROUPS)]


def _with_row_ids(df: DataFrame) -> DataFrame:
    # Materialize the IDs so that a retried task cannot send a row to a different partition.
    return materialize(df.withColumn(_ROW_ID, F.monotonically_increasing_id()))


def _is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized table fits the broadcast limit. Size is measured in one pass and cached."""
    if df not in _size_cache:
        variable_bytes = [
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name, dtype in df.dtypes
            if dtype.startswith(("string", "binary", "array", "struct", "map"))
        ]
        row_bytes = sum(
            variable_bytes, F.lit(FIELD_BYTES * len(df.columns)).cast("long")
        )
        _size_cache[df] = df.agg(F.sum(row_bytes)).first()[0] or 0
    return _size_cache[df] <= _get_limit(df, MAX_BROADCAST_BYTES)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_partner_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    aliased_lookup = lookup.withColumnsRenamed(key_aliases)
    return rows.join(aliased_lookup, reduce(operator.and_, conditions), how).drop(
        *key_aliases.values()
    )
