"""Compute document perplexity by joining n-gram counts to a sharded language model.

A text's log probability under a backoff model can be written as a sum with one term per occurrence
of an n-gram in the model (Heafield, Koehn and Lavie, 2012). A document's score is therefore the
inner product of its n-gram counts and those terms, with each shard contributing a partial sum.
The most frequent n-grams are hot keys that would skew the join, so their terms are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import (
    ROW_KEY,
    materialize_and_release,
    replicate,
    text_or_empty,
)
from loadloom.llm.grouping import Groups
from loadloom.llm.kneser_ney import BLOCK_BYTES, OrderEstimates, smooth_corpus
from loadloom.llm.ngrams import TokenBlock
from loadloom.llm.packing import (
    pack,
    pack_deltas,
    release_memory,
    to_spark_schema,
    iter_text_slices,
    unpack,
    unpack_deltas,
)

SHARD_NGRAMS = 1 << 20
TRAINING_BLOCK_BYTES = 2 << 20
# Terms are stored as fixed-point multiples of this unit, so sums are independent of addition order.
TERM_UNIT = 2.0**-20
# The n-gram Bloom filter has 2 ** 21 words of 8 bytes: 16 MiB, regardless of model size.
FILTER_BITS = 21
# The most frequent eighth of the n-grams are treated as hot keys, up to this limit (3 MiB).
HOT_NGRAMS = 1 << 18

_TERM_FIELDS = [("shard", pa.int32()), ("keys", pa.binary()), ("terms", pa.binary())]
TERM_SCHEMA = pa.schema([*_TERM_FIELDS, ("rarities", pa.binary())])
SHARD_SCHEMA = pa.schema(
    _TERM_FIELDS + [(name, pa.binary()) for name in ("filter", "hot_keys", "hot_terms")]
)
_PER_TEXT_COLUMNS = ("n_tokens", "n_repeats", "terms")
POSTING_SCHEMA = pa.schema(
    [("shard", pa.int32())]
    + [(name, pa.binary()) for name in ("rows", *_PER_TEXT_COLUMNS)]
    + [(name, pa.list_(pa.binary())) for name in ("keys", "counts", "texts")]
)
PARTIAL_SCORE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (ROW_KEY, *_PER_TEXT_COLUMNS)]
)


@dataclass(frozen=True)
class ShardedModel:
    """An n-gram model with one row in ``shards`` per hash range.

    ``unknown`` is the log10 probability of an out-of-vocabulary word.
    """

    shards: DataFrame
    shard_bits: int
    order: int
    unknown: float


class _ModelSummary(NamedTuple):
    """The broadcast part of a model: its Bloom filter and its hot n-grams, sorted by key."""

    bloom: np.ndarray
    hot_keys: np.ndarray
    hot_terms: np.ndarray


def fit_sharded_model(
    documents: DataFrame, order: int = 3, shard_ngrams: int = SHARD_NGRAMS
) -> ShardedModel:
    """Fit an interpolated modified Kneser-Ney model to all the documents."""
    corpus = smooth_corpus(documents, F.lit(True), order, TRAINING_BLOCK_BYTES)
    num_ngrams = sum(stats.types for stats in corpus.tallies)
    shard_bits = min(max(1, (num_ngrams // shard_ngrams).bit_length()), FILTER_BITS)
    oov_log_prob = float(np.log10(corpus.unknown_probability))

    def extract_terms(
        _row: dict, _block: TokenBlock, levels: list[OrderEstimates]
    ) -> pa.Table:
        rows = [
            (
                shard,
                pack_deltas(keys[span]),
                terms[span].tobytes(),
                surprisals[span].tobytes(),
            )
            for keys, terms, surprisals in _iter_ngram_terms(levels, oov_log_prob)
            for shard, span in enumerate(_shard_spans(keys, shard_bits))
        ]
        return pa.table(list(zip(*rows)), schema=TERM_SCHEMA)

    def merge_shard(parts: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [unpack_deltas(packed) for packed in parts["keys"].to_pylist()]
        )
        terms = np.frombuffer(b"".join(parts["terms"].to_pylist()), "<i4")
        surprisals = np.frombuffer(b"".join(parts["rarities"].to_pylist()), np.uint8)
        bloom_words = np.zeros(1 << FILTER_BITS - shard_bits, np.uint64)
        word_indices, masks = _filter_probes(keys)
        np.bitwise_or.at(bloom_words, word_indices % len(bloom_words), masks)
        key_order = np.argsort(keys)
        hot_count = min(len(keys) // 8, HOT_NGRAMS >> shard_bits)
        hot_indices = key_order[
            np.sort(np.argsort(surprisals[key_order], kind="stable")[:hot_count])
        ]
        blobs = [
            pack_deltas(keys[key_order]),
            terms[key_order].tobytes(),
            pack(bloom_words),
        ]
        blobs += [keys[hot_indices].tobytes(), terms[hot_indices].tobytes()]
        return pa.table(
            [parts["shard"][:1], *[[blob] for blob in blobs]], schema=SHARD_SCHEMA
        )

    block_terms = corpus.map_blocks(extract_terms, TERM_SCHEMA)
    shards = block_terms.groupBy("shard").applyInArrow(
        merge_shard, to_spark_schema(SHARD_SCHEMA)
    )
    return ShardedModel(
        materialize_and_release(shards), shard_bits, order, oov_log_prob
    )


def compute_perplexities(
    documents: DataFrame,
    key: Column,
    model: ShardedModel,
    lanes: int,
    repeat_reach: int = 0,
) -> DataFrame:
    """Return ``n_tokens``, ``n_repeats`` and ``perplexity`` for each ``row``.

    ``row`` holds the text's 64-bit ``key``. A repeat is an n-gram of the model's order that also
    occurs within the previous ``repeat_reach`` tokens of the same text.

    The join is salted: documents are split into ``lanes`` buckets, and every shard is replicated to
    each bucket. This bounds per-task memory regardless of n-gram frequency. A Bloom filter drops
    most n-grams missing from the model before the shuffle, without affecting the results.
    """
    order, shard_bits = model.order, model.shard_bits
    # Broadcast a plain tuple so that executors can unpickle it without this package.
    summary = documents.sparkSession.sparkContext.broadcast(
        tuple(_collect_model_summary(model))
    )

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, BLOCK_BYTES):
            yield _build_postings(
                batch, _ModelSummary(*summary.value), order, shard_bits, repeat_reach
            )

    texts = documents.select(key.alias(ROW_KEY), text_or_empty().alias("text"))
    # Salt by partition ID so a retried task uses the same bucket even if its blocks differ.
    salt = F.spark_partition_id() % lanes
    postings = texts.mapInArrow(
        iter_postings, to_spark_schema(POSTING_SCHEMA)
    ).withColumn("lane", salt)
    shards = replicate(model.shards.select("shard", "keys", "terms"), lanes, "lane")
    cogrouped = postings.groupBy("lane", "shard").cogroup(
        shards.groupBy("lane", "shard")
    )
    mean_log_prob = F.sum("terms") * TERM_UNIT / F.sum("n_tokens") + model.unknown
    count_aggs = [F.max(name).alias(name) for name in ("n_tokens", "n_repeats")]
    return (
        cogrouped.applyInArrow(
            _compute_inner_products, to_spark_schema(PARTIAL_SCORE_SCHEMA)
        )
        .groupBy(ROW_KEY)
        .agg(*count_aggs, F.pow(10, -mean_log_prob).alias("perplexity"))
    )


def _iter_ngram_terms(
    levels: list[OrderEstimates], oov_log_prob: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram keys, terms and surprisals (in quarter bits) for each order.

    A term is the n-gram's log probability gain over backing off, plus its own log backoff weight.
    """
    backoff_prob = 10**oov_log_prob
    joint_prob = np.ones(1)
    for level in levels:
        keys = level.grams.keys[level.owned]
        positions = level.grams.firsts()[level.owned]
        keys = keys[level.seen[positions]]
        positions = positions[level.seen[positions]]
        terms = np.log10((level.probability * level.backoff / backoff_prob)[positions])
        joint_prob = np.roll(joint_prob, 1) * level.probability
        surprisals = np.clip(-4 * np.log2(joint_prob[positions]), 0, 255).astype(
            np.uint8
        )
        yield keys, np.rint(terms / TERM_UNIT).astype("<i4"), surprisals
        backoff_prob = np.roll(level.backoff, 1) * level.probability


def _shard_spans(sorted_keys: np.ndarray, shard_bits: int) -> list[slice]:
    lower_bounds = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(
        64 - shard_bits
    )
    starts = np.searchsorted(sorted_keys, lower_bounds)
    return [slice(*span) for span in pairwise([*starts, len(sorted_keys)])]


def _filter_probes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bit mask for each key.

    The key's leading bits select the word, and the following bits select three bits within it.
    """
    masks = np.zeros(len(keys), np.uint64)
    for shift in (24, 30, 36):
        masks |= np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
    return (keys >> np.uint64(64 - FILTER_BITS)).view(np.int64), masks


def _collect_model_summary(model: ShardedModel) -> _ModelSummary:
    shards = sorted(
        model.shards.select("shard", "filter", "hot_keys", "hot_terms").collect()
    )
    bloom_words = np.zeros(1 << FILTER_BITS, np.int64).reshape(
        1 << model.shard_bits, -1
    )
    for shard in shards:
        bloom_words[shard.shard] = unpack(shard.filter)
    return _ModelSummary(
        bloom_words.ravel().view(np.uint64),
        np.frombuffer(b"".join(shard.hot_keys for shard in shards), np.uint64),
        np.frombuffer(b"".join(shard.hot_terms for shard in shards), "<i4"),
    )


def _build_postings(
    batch: pa.RecordBatch,
    summary: _ModelSummary,
    order: int,
    shard_bits: int,
    repeat_reach: int,
) -> pa.RecordBatch:
    """Build a block's posting lists (n-gram keys, counts and text indices) per shard and order.

    Locally computed per-text totals, including the sum of hot terms, are sent to the first shard.
    """
    block = TokenBlock.of(batch["text"])
    release_memory()
    lengths = block.lengths()
    token_to_text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    hot_sums = np.zeros(len(lengths), np.int64)
    defaults = {"rows": batch[ROW_KEY].to_numpy().tobytes()} | dict.fromkeys(
        _PER_TEXT_COLUMNS, pack(hot_sums)
    )
    shards = [
        defaults | {"shard": n, "keys": [], "counts": [], "texts": []}
        for n in range(1 << shard_bits)
    ]
    for n in range(1, order + 1):
        hashes = block.hashes(n)
        word_indices, masks = _filter_probes(hashes)
        candidates = np.flatnonzero(summary.bloom.take(word_indices) & masks == masks)
        ngrams = Groups.of(hashes.take(candidates))
        counts = ngrams.sizes()
        text_ids = ngrams.arranged(token_to_text.take(candidates))
        terms = _lookup_terms(ngrams.keys, summary.hot_keys, summary.hot_terms)
        np.add.at(hot_sums, text_ids, np.repeat(terms, counts))

        needs_join = terms == 0
        text_ids = text_ids[np.repeat(needs_join, counts)].astype(np.int32)
        keys = ngrams.keys[needs_join]
        counts = counts[needs_join]
        offsets = np.append(0, np.cumsum(counts))
        for shard, span in zip(shards, _shard_spans(keys, shard_bits)):
            deltas = np.diff(
                text_ids[offsets[span.start] : offsets[span.stop]], prepend=0
            )
            shard["keys"].append(pack_deltas(keys[span]))
            shard["counts"].append(pack(counts[span]))
            shard["texts"].append(pack(deltas % len(lengths)))
    shards[0] |= {"n_tokens": pack(lengths), "terms": pack(hot_sums)}
    if repeat_reach:
        shards[0]["n_repeats"] = pack(block.repeats(order, repeat_reach))
    return pa.RecordBatch.from_pylist(shards, POSTING_SCHEMA)


def _compute_inner_products(postings: pa.Table, shard: pa.Table) -> pa.Table:
    model_keys = np.zeros(0, np.uint64)
    model_terms = np.zeros(0, np.int32)
    for row in shard.to_pylist():
        model_keys = unpack_deltas(row["keys"])
        model_terms = np.frombuffer(row["terms"], "<i4")
    batches = []
    for i in range(postings.num_rows):
        (block,) = postings.slice(i, 1).to_pylist()
        row_keys = np.frombuffer(block["rows"], np.int64)
        *count_cols, sums = [unpack(block[name]) for name in _PER_TEXT_COLUMNS]
        for keys, counts, deltas in zip(block["keys"], block["counts"], block["texts"]):
            terms = _lookup_terms(unpack_deltas(keys), model_keys, model_terms)
            text_ids = np.cumsum(unpack(deltas)) % len(row_keys)
            np.add.at(sums, text_ids, np.repeat(terms, unpack(counts)))
        batches.append(
            pa.record_batch([row_keys, *count_cols, sums], schema=PARTIAL_SCORE_SCHEMA)
        )
    return pa.Table.from_batches(batches, PARTIAL_SCORE_SCHEMA)


def _lookup_terms(
    keys: np.ndarray, model_keys: np.ndarray, model_terms: np.ndarray
) -> np.ndarray:
    """Return the term for each key, or 0 if the key is not in the model."""
    if not len(model_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(model_keys, keys), len(model_keys) - 1)
    return np.where(model_keys[indices] == keys, model_terms[indices], 0).astype(
        np.int64
    )
