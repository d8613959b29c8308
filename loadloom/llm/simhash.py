"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match in at least one of ``d + 1`` bit blocks
(Manku, Jain and Das Sarma, 2007), so joining on the blocks finds every near-duplicate pair.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadloom.llm.components import connected_components
from loadloom.llm.corpus import ROW_KEY, row_key, text_or_empty, join_decisions
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
MAX_BUCKET_SIZE = 512

_BUCKET_KEYS = ["mask", "block"]


def simhash_groups(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits) and ``component_id`` for each input row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half the shingles, including duplicates. Documents are
    connected when the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component.

    A text shorter than ``shingle_size`` words forms one shingle. Null and empty texts have
    fingerprint 0 and are matched normally; long texts are not truncated. ``component_id`` is null
    only if every id in the component is null. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    members = _assign_components(documents, shingle_size, max_distance)
    component_id = F.col("first.row.doc_id").alias("component_id")
    return members.select("row.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_groups` component.

    All columns are preserved. Rows with the same id and text are also deduplicated.
    """
    members = _assign_components(documents, shingle_size, max_distance)
    key_counts = members.groupBy(
        ROW_KEY, (F.col(ROW_KEY) == F.col("first.row")).alias("is_first")
    ).count()
    duplicates = materialize(key_counts.filter("count > 1 OR NOT is_first"))
    key = row_key("text")
    unique_rows = join_decisions(
        documents, key, duplicates.select(ROW_KEY), "left_anti", sparse=True
    )
    tied_keys = duplicates.filter("is_first").select(ROW_KEY)
    if not tied_keys.count():
        return unique_rows
    tied_rows = join_decisions(documents, key, tied_keys, "left_semi", sparse=True)
    record = F.struct("*")
    deduplicated = tied_rows.groupBy(key).agg(
        F.min_by(record, F.to_json(record)).alias("one")
    )
    return unique_rows.union(deduplicated.select("one.*"))


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``left``/``right`` pairs of distinct fingerprints at most ``max_distance`` bits apart.

    Buckets larger than ``max_bucket`` are split again before the self-join, by applying pigeonhole
    blocking to the bits that vary within the bucket. Every pair is found, some more than once.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_bits must lie between 0 and 31")
    # Any bucket above this size has enough varying bits for every block to split it.
    bucket_limit = max(max_bucket, 1 << max_distance)
    all_bits = F.lit(-1).cast("long")
    masks = (
        fingerprints.sparkSession.range(1)
        .select(_block_masks(all_bits, max_distance))
        .first()[0]
    )
    pending = fingerprints.withColumn(
        "masks", F.array(*[F.lit(m).cast("long") for m in masks])
    )
    small_bucket_dfs = []
    while True:
        entries = materialize(_explode_blocks(pending))
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized_buckets = materialize(
            bucket_stats.filter(F.col("size") > bucket_limit).select(
                *_BUCKET_KEYS,
                _block_masks(F.col("varying"), max_distance).alias("masks")
            )
        )
        if not oversized_buckets.count():
            return _find_pairs_in_buckets(
                reduce(DataFrame.unionByName, [*small_bucket_dfs, entries]),
                max_distance,
            )
        small_bucket_dfs.append(
            lookup_join(entries, oversized_buckets, _BUCKET_KEYS, "left_anti")
        )
        pending = (
            lookup_join(entries, oversized_buckets, _BUCKET_KEYS, "inner")
            .drop(*_BUCKET_KEYS)
            .distinct()
        )


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and component representative (``first``)."""
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        documents.select(row_key("text").alias(ROW_KEY), fingerprint_col)
    )
    sort_key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), ROW_KEY)
    agg_exprs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    fingerprint_stats = materialize(
        fingerprinted.groupBy("fingerprint").agg(*agg_exprs)
    )

    labels = connected_components(
        find_near_duplicate_pairs(fingerprint_stats.select("fingerprint"), max_distance)
    )
    labeled = lookup_join(
        fingerprint_stats, labels.toDF("fingerprint", "label"), ["fingerprint"]
    )
    representatives = (
        labeled.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first").alias("leader"))
    )
    duplicates = labeled.filter("label IS NOT NULL OR copies > 1")
    representative_lookup = lookup_join(duplicates, representatives, ["label"]).select(
        "fingerprint", F.coalesce("leader", "first").alias("first")
    )
    members = lookup_join(fingerprinted, representative_lookup, ["fingerprint"])
    return members.withColumn("first", F.coalesce("first", sort_key))


def _block_masks(varying_bits: Column, max_distance: int) -> Column:
    """Assign varying bits round-robin to ``max_distance + 1`` masks; each has all constant bits."""
    powers = F.array(*[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    bits = F.filter(powers, lambda power: power.bitwiseAND(varying_bits) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(
            bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(max_distance + 1)))


def _explode_blocks(df: DataFrame) -> DataFrame:
    entries = df.select("fingerprint", F.explode("masks").alias("mask"))
    return entries.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_pairs_in_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.withColumnRenamed("fingerprint", "left")
    right = entries.withColumnRenamed("fingerprint", "right")
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    pairs = left.join(right.hint("merge"), _BUCKET_KEYS)
    return pairs.filter(
        (F.col("left") < F.col("right")) & (distance <= max_distance)
    ).drop(*_BUCKET_KEYS)
