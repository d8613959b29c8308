"""Exact BM25 ranking of all documents for a set of query items, scoring identical bags only once.

A document's score depends only on its query term frequencies (its *bag* of words) and its length
normalization factor. Documents that match on both form an equivalence class. Each class is scored
once and expanded to its members only if it can still reach an item's top k. Document texts are
read once per block of items and never shuffled or exploded into term-document rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import text_or_empty
from loadloom.llm.packing import iter_text_slices
from loadloom.plans.ordered import top_n_per_group, with_preceding_sum
from loadloom.plans.skew import apply_by_group_size
from loadloom.plans.workspace import materialize

# Size budget for a block's item texts and ranked ids, which it may exceed by one item.
# The block's terms are broadcast.
BLOCK_BYTES = 16 << 20
ID_BYTES = 8
SLICE_BYTES = 4 << 20
PRODUCTS_AT_ONCE = 1 << 19
SALTS = 1024
WEIGHT_UNIT, SATURATION_UNIT = 1000, 1_000_000

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so that rankings do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalization.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weights(self, holders: np.ndarray, num_docs: int) -> np.ndarray:
        """Return IDF weights, in thousandths, for the document frequencies in ``holders``."""
        idf = np.log((2 * num_docs + 2) / (2 * holders + 1))
        return np.floor(WEIGHT_UNIT * idf).astype(np.int64)

    def length_factor(self, terms: Column, num_docs: int, total_terms: int) -> Column:
        """Return the length normalization factor, ``1 - b + b * length / mean``, in percent."""
        scaled_length = terms.cast("decimal(12, 0)") * (self.b_percent * num_docs)
        return (
            100
            - self.b_percent
            + F.call_function("div", scaled_length, F.lit(total_terms))
        )

    def saturated(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return (
            SATURATION_UNIT
            * 1000
            * counts
            // (1000 * counts + self.k1_tenths * length_factors)
        )


class _Items(NamedTuple):
    """An inverted index over a block of items. ``askers`` holds the concatenated posting lists."""

    ids: pa.Array
    vocabulary: pa.Array
    askers: np.ndarray
    asker_bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Items":
        terms = _tokenize(block["text"].combine_chunks())
        encoded_terms = terms.flatten().dictionary_encode()
        item_indices = pc.list_parent_indices(terms).to_numpy()
        pairs = np.unique(
            encoded_terms.indices.to_numpy().astype(np.int64) << 32 | item_indices
        )
        offsets = np.searchsorted(
            pairs >> 32, np.arange(len(encoded_terms.dictionary) + 1)
        )
        postings = (pairs & 0xFFFFFFFF).astype(np.int32)
        return cls(
            block["item_id"].combine_chunks(),
            encoded_terms.dictionary,
            postings,
            offsets,
        )


class _TopKTracker:
    """Tracks each item's top ``k`` documents among the classes scored by one task.

    An item's threshold (``bar_scores``, ``bar_ids``) is the score and id of its ``k``-th document.
    A class's first member must beat it, which bounds memory and output however many classes tie.
    """

    def __init__(self, num_items: int, k: int):
        self.k = k
        self.bar_scores = np.zeros(num_items, np.int64)
        self.bar_ids = np.full(num_items, np.iinfo(np.int64).min)
        self.entries = [np.empty((3, 0), np.int64)]
        self.unsettled = 0

    def offer(self, scores: np.ndarray, members: pa.ListArray) -> None:
        """Add candidate classes, given their per-item scores and ascending member ids."""
        wins_tie = pc.list_element(members, 0).to_numpy()[:, None] < self.bar_ids
        classes, items = np.nonzero(scores + wins_tie > self.bar_scores)
        candidate_scores = scores[classes, items]
        chunk_size = PRODUCTS_AT_ONCE // self.k + 1
        for start in range(0, len(items), chunk_size):
            member_ids = members.take(classes[start : start + chunk_size])
            parent_indices = start + pc.list_parent_indices(member_ids).to_numpy()
            self.entries.append(
                np.stack(
                    [
                        items[parent_indices],
                        candidate_scores[parent_indices],
                        member_ids.flatten(),
                    ]
                )
            )
            self.unsettled += len(parent_indices)
            if self.unsettled >= self.k * len(self.bar_ids):
                self.settle()

    def settle(self) -> np.ndarray:
        """Prune to each item's top ``k`` and return item indices, scores and doc ids as three rows."""
        items, scores, doc_ids = entries = np.hstack(self.entries)
        entries = entries[:, np.lexsort((doc_ids, -scores, items))]
        ranks = np.arange(1, len(items) + 1) - np.searchsorted(entries[0], entries[0])
        full_items, kth_scores, kth_ids = entries[:, ranks == self.k]
        self.bar_scores[full_items], self.bar_ids[full_items] = kth_scores, kth_ids
        self.entries, self.unsettled = [entries[:, ranks <= self.k]], 0
        return self.entries[0]


def rank_documents(
    items: DataFrame,
    documents_df: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated
    terms in an item count once. Corpus statistics cover every document with at least one term. Only
    positive scores are returned, and ties are broken by ascending ``doc_id``.

    Null and empty texts have no terms, and long texts are never truncated. Documents with a null id
    count towards the statistics but are not returned. Duplicate documents are counted and returned
    separately. A null ``item_id`` is treated like any other id, and items are deduplicated by id,
    keeping the greatest text. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    texts_df = documents_df.select(F.col("doc_id").cast("long"), _text_bytes())
    blocks = _iter_item_blocks(items, k, block_bytes)
    return reduce(
        DataFrame.union,
        [_search(_Items.of(block), texts_df, k, bm25) for block in blocks],
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _iter_item_blocks(items: DataFrame, k: int, block_bytes: int) -> Iterator[pa.Table]:
    """Collect deduplicated items in blocks split by cumulative size. Yields at least one block."""
    texts_df = items.select(F.col("item_id").cast("long"), _text_bytes())
    deduped_df = materialize(
        top_n_per_group(texts_df, ["item_id"], [F.desc("text")], 1, "copy").drop("copy")
    )
    item_bytes = F.length("text").cast("long") + ID_BYTES * k
    if (deduped_df.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield deduped_df.toArrow()
        return
    assigned_df = with_preceding_sum(deduped_df, [], ["item_id"], item_bytes, "before")
    assigned_df = materialize(
        assigned_df.withColumn("block", F.expr(f"before div {block_bytes}"))
    )
    for (block_id,) in assigned_df.select("block").distinct().collect():
        yield assigned_df.filter(F.col("block") == block_id).toArrow()


def _search(items: _Items, texts: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    # Broadcast a plain tuple so that executors can unpickle it without this package.
    broadcast_items = sc.broadcast(tuple(items))

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            yield _build_bags_of_words(batch, _Items(*broadcast_items.value).vocabulary)

    bags_df = texts.mapInArrow(build_bags, "doc_id long, terms long, bag binary")
    bags_df = materialize(bags_df.filter(F.col("terms") > 0))
    num_docs, total_terms = bags_df.agg(F.count("*"), F.sum("terms")).first()
    weights = sc.broadcast(
        bm25.weights(
            _count_document_frequencies(bags_df, len(items.vocabulary)), num_docs
        )
    )
    factor = bm25.length_factor(F.col("terms"), num_docs, total_terms or 1)

    scored_df = _scored(
        _group_identical_bags(bags_df.withColumn("factor", factor), k),
        broadcast_items,
        weights,
        k,
        bm25,
    )
    ranked_df = top_n_per_group(
        scored_df, ["item_id"], [F.desc("score"), "doc_id"], k, "rank"
    )
    result_df = materialize(ranked_df.select("item_id", "rank", "doc_id", "score"))
    broadcast_items.destroy()
    weights.destroy()
    return result_df


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split binary texts into normalized terms, returning null for a text with no terms."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.binary())]).buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE))
    normalized_texts = pa.Array.from_buffers(
        pa.string(), len(texts), [None, offsets, normalized_data]
    )
    trimmed = pc.ascii_trim_whitespace(normalized_texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _build_bags_of_words(texts: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each text's length in ``terms`` and its ``bag`` of sorted (term id, count) pairs."""
    terms = _tokenize(texts["text"])
    term_ids = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    doc_indices = pc.list_parent_indices(terms).to_numpy()
    pairs, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    entries = np.column_stack([pairs & 0xFFFFFFFF, counts]).astype("<u4")
    offsets = (
        2 * entries.itemsize * np.searchsorted(pairs >> 32, np.arange(len(terms) + 1))
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(entries.tobytes()),
    ]
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "terms": np.bincount(doc_indices, minlength=len(terms)),
            "bag": pa.Array.from_buffers(pa.binary(), len(terms), buffers),
        }
    )


def _flatten_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated term ids and counts of all bags, and the number of entries per bag."""
    entries = np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2)
    bag_sizes = pc.binary_length(bags).to_numpy() // (2 * entries.itemsize)
    return entries[:, 0].astype(np.int64), entries[:, 1].astype(np.int64), bag_sizes


def _count_document_frequencies(bags_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the documents containing each term, pre-aggregating to one row per term and task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                _flatten_bags(batch["bag"])[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = bags_df.select("bag").mapInArrow(
        count_partition, "term long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs


def _group_identical_bags(bags_df: DataFrame, k: int) -> DataFrame:
    """Group documents into equivalence classes and list their ``members`` by ascending id.

    Grouping includes the bag as well as its hash to guard against collisions. Only the first ``k``
    members of a class can be ranked, so no task emits more. Classes that span very many tasks are
    aggregated in two stages using a salt.
    """
    group_keys = ["digest", "factor", "bag"]

    def limit_per_salt(df: DataFrame) -> DataFrame:
        salted_df = df.withColumn("salt", F.spark_partition_id() % SALTS)
        return top_n_per_group(
            salted_df, [*group_keys, "salt"], ["doc_id"], k, "copy"
        ).drop("salt", "copy")

    eligible_df = bags_df.filter(F.col("doc_id").isNotNull() & (F.length("bag") > 0))
    hashed_df = eligible_df.select(
        F.xxhash64("factor", "bag").alias("digest"), "factor", "bag", "doc_id"
    )
    pruned_df = apply_by_group_size(
        hashed_df, ["digest"], ordinary=lambda df: df, crowded=limit_per_salt
    )
    top_k_df = top_n_per_group(pruned_df, group_keys, ["doc_id"], k, "copy")
    return top_k_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("doc_id")).alias("members")
    )


def _scored(
    classes: DataFrame, shared: Broadcast, weights: Broadcast, k: int, bm25: Bm25
) -> DataFrame:
    """Score each class against all items. Each task emits only its top ``k`` documents per item."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*shared.value)
        top_k = _TopKTracker(len(items.ids), k)
        for batch in filter(len, batches):
            for start, scores in _iter_score_matrices(
                batch, items, weights.value, bm25
            ):
                top_k.offer(scores, batch["members"].slice(start, len(scores)))
        item_indices, scores, doc_ids = top_k.settle()
        yield pa.record_batch(
            {
                "item_id": items.ids.take(item_indices),
                "score": scores,
                "doc_id": doc_ids,
            }
        )

    return classes.mapInArrow(score_partition, "item_id long, score long, doc_id long")


def _iter_score_matrices(
    classes: pa.RecordBatch, items: _Items, weights: np.ndarray, bm25: Bm25
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and class-by-item score matrix of each bounded chunk of classes."""
    term_ids, counts, bag_sizes = _flatten_bags(classes["bag"])
    class_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    term_scores = weights[term_ids] * bm25.saturated(
        counts, classes["factor"].to_numpy()[class_indices]
    )
    posting_starts = items.asker_bounds[term_ids]
    fanout = items.asker_bounds[term_ids + 1] - posting_starts
    num_items = len(items.ids)
    bag_offsets = np.append(0, np.cumsum(bag_sizes))
    chunk_ids = (
        np.cumsum(np.add.reduceat(fanout, bag_offsets[:-1]) + num_items)
        // PRODUCTS_AT_ONCE
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(bag_sizes)]
    ):
        chunk = slice(bag_offsets[start], bag_offsets[stop])
        ends = np.cumsum(fanout[chunk])
        posting_indices = np.repeat(
            posting_starts[chunk] + fanout[chunk] - ends, fanout[chunk]
        ) + np.arange(ends[-1])
        flat_indices = (
            np.repeat((class_indices[chunk] - start) * num_items, fanout[chunk])
            + items.askers[posting_indices]
        )
        scores = np.zeros((stop - start) * num_items, np.int64)
        np.add.at(scores, flat_indices, np.repeat(term_scores[chunk], fanout[chunk]))
        yield start, scores.reshape(-1, num_items)
