"""Distributed interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The corpus is materialized once as token blocks, which exchange n-gram counts from the highest order
down. Each n-gram is owned by one block, which counts it towards its context and its suffix in the
next lower order. This yields the continuation counts that the method requires. Each block can then
compute the global model's estimates for the n-grams it contains. No n-grams are pruned, and the
model is never collected in one place, so the corpus can be of any size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import text_or_empty
from loadloom.llm.grouping import Groups
from loadloom.llm.key_sums import (
    REQUEST_SCHEMA,
    KeyExchange,
    aggregate_requests,
    read_replies,
)
from loadloom.llm.ngrams import NO_GRAM, TokenBlock, WordGroups
from loadloom.llm.packing import (
    iter_rows,
    pack,
    pack_deltas,
    release_memory,
    to_spark_schema,
    iter_text_slices,
    unpack,
    unpack_deltas,
)
from loadloom.plans.workspace import materialize

# A task needs memory of about 40x the block's text size.
BLOCK_BYTES = 6 << 20
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

BLOCK_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("is_training", pa.list_(pa.bool_())),
        ("words", pa.binary()),
        ("tokens", pa.binary()),
        ("text_bytes", pa.int64()),
        ("training_tokens", pa.int64()),
    ]
)


class NgramCounts(NamedTuple):
    """Aggregated counts for each n-gram below the highest order.

    ``adjusted`` is the number of distinct preceding words. At the highest order and at the start of
    a text it equals the raw count, ``plain``. The other fields describe the n-gram's extensions:
    the sum of their adjusted counts, and how many have a count of 1, 2 and 3+.
    """

    adjusted: np.ndarray
    extended: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    often: np.ndarray
    plain: np.ndarray | None = None


class OrderStats(NamedTuple):
    """Statistics for one order: distinct n-grams, total count, and counts of counts 1 to 4."""

    types: int = 0
    total: int = 0
    n1: int = 0
    n2: int = 0
    n3: int = 0
    n4: int = 0

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        n = (0, self.n1, self.n2, self.n3, self.n4)
        if all(n[1:]):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimates = [
                count - (count + 1) * ratio * n[count + 1] / n[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


class OrderEstimates(NamedTuple):
    """Model estimates at one order for the n-gram ending at each token of a block.

    ``probability`` is the conditional probability of its last word given the preceding words.
    ``backoff`` is the weight given to the next lower order when the n-gram is the context.
    ``plain`` holds raw counts, for unigrams only. ``owned`` has one entry per distinct n-gram in
    ``grams`` rather than per token.
    """

    grams: Groups | WordGroups
    owned: np.ndarray
    seen: np.ndarray
    probability: np.ndarray
    backoff: np.ndarray
    plain: np.ndarray | None


BlockFunction = Callable[[dict, TokenBlock, list[OrderEstimates]], pa.Table]


@dataclass(frozen=True)
class SmoothedCorpus:
    """Materialized token blocks, their aggregated n-gram counts, and :class:`OrderStats` per order."""

    blocks: DataFrame
    sums: DataFrame
    tallies: Sequence[OrderStats]
    training_tokens: int

    @property
    def unknown_probability(self) -> float:
        """The unigram probability of an out-of-vocabulary word. All such words count as one type."""
        return _unknown_probability(self.tallies[0])

    def map_blocks(self, func: BlockFunction, schema: pa.Schema) -> DataFrame:
        """Call ``func`` with each block's row, tokens and per-order estimates, lowest order first."""
        order_stats = self.tallies

        def process_block(rows: pa.Table, sums: pa.Table) -> pa.Table:
            (row,) = rows.to_pylist()
            block = _unpack_token_block(row)
            return func(row, block, _interpolate_orders(block, sums, order_stats))

        return _apply_with_sums(self.blocks, self.sums, process_block, schema)


def smooth_corpus(
    documents_df: DataFrame,
    is_training: Column,
    order: int,
    block_bytes: int = BLOCK_BYTES,
) -> SmoothedCorpus:
    """Count n-grams in the documents matching ``is_training``, for use in scoring all documents."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        text_or_empty().alias("text"),
    )
    tokenized_df = texts_df.mapInArrow(
        partial(_tokenize, block_bytes), to_spark_schema(BLOCK_SCHEMA)
    )
    # Replies are matched by position, so materialize the blocks to keep them stable across retries.
    blocks_df = materialize(
        tokenized_df.withColumn("block", F.xxhash64(F.monotonically_increasing_id()))
    )
    total_bytes, training_tokens = blocks_df.agg(
        F.sum("text_bytes"), F.sum("training_tokens")
    ).first()
    exchange = KeyExchange(((total_bytes or 0) // (2 * block_bytes)).bit_length())

    requests_df = blocks_df.mapInArrow(
        partial(_emit_highest_order_counts, exchange, order),
        to_spark_schema(REQUEST_SCHEMA),
    )
    replies = {order: aggregate_requests(exchange, requests_df)}
    for lower_order in range(order - 1, 0, -1):
        emit_counts = partial(_emit_lower_order_counts, exchange, lower_order)
        adjusted_df = replies[lower_order + 1].withColumn(
            "values", F.slice("values", 1, 1)
        )
        requests_df = _apply_with_sums(
            blocks_df, adjusted_df, emit_counts, REQUEST_SCHEMA
        )
        replies[lower_order] = aggregate_requests(exchange, requests_df)
    sums_df = reduce(
        DataFrame.unionByName,
        [df.withColumn("order", F.lit(n)) for n, df in replies.items()],
    )
    return SmoothedCorpus(
        blocks_df, sums_df, _collect_order_stats(sums_df, order), training_tokens or 0
    )


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, block_bytes):
        block = TokenBlock.of(batch["text"])
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        row = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "is_training": is_training,
            "words": pack_deltas(block.words),
            "tokens": pack(block.tokens),
            "text_bytes": batch["text"].nbytes,
            "training_tokens": block.lengths()[is_training].sum(),
        }
        yield pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)


def _unpack_token_block(row: dict) -> TokenBlock:
    return TokenBlock(unpack_deltas(row["words"]), unpack(row["tokens"]))


def _apply_with_sums(
    blocks_df: DataFrame,
    sums_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    def apply_and_release(rows: pa.Table, replies: pa.Table) -> pa.Table:
        result = func(rows, replies)
        release_memory()
        return result

    cogrouped = blocks_df.groupBy("block").cogroup(sums_df.groupBy("sender"))
    return cogrouped.applyInArrow(apply_and_release, to_spark_schema(schema))


def _emit_highest_order_counts(
    exchange: KeyExchange, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        block = _unpack_token_block(row)
        ngrams = block.grams(order)
        counts = ngrams.sums(
            ngrams.arranged(np.repeat(row["is_training"], block.lengths()))
        )
        counts[ngrams.keys == NO_GRAM] = 0
        yield from exchange.parcels(row["block"], ngrams.keys, [counts]).to_batches()


def _emit_lower_order_counts(
    exchange: KeyExchange, order: int, rows: pa.Table, replies: pa.Table
) -> pa.Table:
    """Derive a block's partial :class:`NgramCounts` from the next-higher-order n-grams it owns."""
    (row,) = rows.to_pylist()
    block = _unpack_token_block(row)
    ngrams = block.grams(order)
    higher_order_sums = read_replies(replies)
    # Count each owned n-gram at one token: where its suffix ends, one past the end of its context.
    counts = block.grams(order + 1).at_firsts(
        higher_order_sums.values[0] * higher_order_sums.owned
    )
    extension_counts = ngrams.arranged(np.roll(counts, -1))
    training_mask = np.repeat(row["is_training"], block.lengths())
    continuation_mask = counts > 0
    text_starts = block.at_place(order - 2)
    continuation_mask[text_starts] = training_mask[text_starts]
    partial_counts = NgramCounts(
        adjusted=ngrams.sums(ngrams.arranged(continuation_mask)),
        extended=ngrams.sums(extension_counts),
        once=ngrams.sums(extension_counts == 1),
        twice=ngrams.sums(extension_counts == 2),
        often=ngrams.sums(extension_counts > 2),
        plain=ngrams.sums(training_mask) if order == 1 else None,
    )
    columns = [column for column in partial_counts if column is not None]
    return exchange.parcels(row["block"], ngrams.keys, columns)


def _collect_order_stats(sums_df: DataFrame, order: int) -> list[OrderStats]:
    schema = pa.schema([(name, pa.int64()) for name in ("order", *OrderStats._fields)])

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((order, len(OrderStats._fields)), np.int64)
        for reply in iter_rows(batches):
            counts = unpack(reply["counts"]) * unpack(reply["owned"])
            counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
            stats[reply["order"] - 1] += [
                np.count_nonzero(counts),
                counts.sum(),
                *counts_of_counts,
            ]
        yield pa.record_batch([np.arange(1, order + 1), *stats.T], schema=schema)

    counts_df = sums_df.select("order", "owned", F.col("values")[0].alias("counts"))
    totals_df = (
        counts_df.mapInArrow(summarize_partition, to_spark_schema(schema))
        .groupBy("order")
        .sum(*OrderStats._fields)
    )
    stats_by_order = {row[0]: OrderStats(*row[1:]) for row in totals_df.collect()}
    return [stats_by_order.get(n, OrderStats()) for n in range(1, order + 1)]


def _unknown_probability(unigrams: OrderStats) -> float:
    if not unigrams.total:
        return 1.0
    discount_mass = unigrams.discounts()[1:] @ [
        unigrams.n1,
        unigrams.n2,
        unigrams.types - unigrams.n1 - unigrams.n2,
    ]
    return float(discount_mass) / unigrams.total / (unigrams.types + 1)


def _interpolate_orders(
    block: TokenBlock, replies: pa.Table, order_stats: Sequence[OrderStats]
) -> list[OrderEstimates]:
    """Interpolate probabilities from the lowest order to the highest.

    An n-gram's suffix ends at the same token, and its context ends one token earlier.
    """
    estimates = []
    context_total = max(order_stats[0].total, 1)
    lower_order_term = _unknown_probability(order_stats[0])
    for order, stats in enumerate(order_stats, start=1):
        ngrams = block.grams(order)
        sums = read_replies(replies.filter(pc.equal(replies["order"], order)))
        adjusted = ngrams.spread(sums.values[0])
        probability = adjusted - stats.discounts().take(np.minimum(adjusted, 3))
        probability /= context_total
        probability += lower_order_term
        backoff, raw_counts = np.ones(1), sums.values[0]
        if order < len(order_stats):
            counts = NgramCounts(*sums.values)
            _, d1, d2, d3_plus = order_stats[order].discounts()
            discount_mass = (
                d1 * counts.once + d2 * counts.twice + d3_plus * counts.often
            )
            total = np.maximum(counts.extended, 1)
            raw_counts = counts.plain
            backoff = ngrams.spread(np.where(counts.extended, discount_mass / total, 1))
            context_total = np.roll(ngrams.spread(total), 1)
            lower_order_term = np.roll(backoff, 1) * probability
        raw_counts = ngrams.spread(raw_counts) if order == 1 else None
        estimates.append(
            OrderEstimates(
                ngrams, sums.owned, adjusted > 0, probability, backoff, raw_counts
            )
        )
    return estimates
