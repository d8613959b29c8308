"""Exact top-k inner products using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into slices, and a score is the sum of one partial score per slice. A
*tile* pairs a block of queries with a shard of candidates, and holds one list of partial scores per
query and slice. The algorithm (TPUT) runs as follows:

1. Compute full scores for the top entries of each list. These give each query a cutoff, which is a
   lower bound on its ``k``-th highest score.
2. Send the cutoffs to all lists, which report every entry scoring at least ``cutoff / slices``.
   A candidate that no list reports cannot reach the cutoff.
3. Look up the missing partial scores of candidates whose upper bound still reaches the cutoff.

All lists of a tile are processed in one task, so partial scores are never shuffled, only cutoffs
and the full scores of the remaining candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import replicate
from loadloom.llm.packing import iter_rows, from_bytes, to_bytes
from loadloom.llm.vectors import (
    COMPONENTS_PER_PARTITION,
    as_matrix,
    top_k_matches,
    compute_num_partitions,
    get_count_and_dimension,
    filter_valid_vectors,
)
from loadloom.plans.ordered import top_n_per_group
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

SCORE_BATCH_SIZE = 1 << 21
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Vectors with a larger component go into separate tiles, so that the others can still use float64.
WIDE_COMPONENT_THRESHOLD = 2**20


class _PartialScores(NamedTuple):
    """Partial scores for a batch of queries.

    ``partials`` is indexed by slice, query and candidate. ``bars`` holds each query's cutoff and
    tie-breaking id.
    """

    partials: np.ndarray
    ids: np.ndarray
    is_other: np.ndarray
    bars: np.ndarray


# Maps partial scores and ``k`` to a boolean mask of the query-candidate pairs to score in full.
CandidateSelector = Callable[[_PartialScores, int], np.ndarray]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component ``x`` of the valid vectors to ``floor(scale * x)``.

    The results remain doubles, which represent them exactly at any magnitude.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return filter_valid_vectors(embeddings).withColumn(
        "embedding", F.transform("embedding", quantize_component)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    slices: int = 2,
    part_components: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``embedding``; see :func:`quantize`. A query
    never matches its own id, and ties go to the smaller id. More ``slices`` give looser bounds.

    Rows with a null id, vector or component are dropped. Components may have any magnitude, and
    final scores are clamped to the int64 range. Zero and empty vectors score 0. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    # Among identical vectors only the k smallest ids can match, plus one if the query is among them.
    pruned_df = top_n_per_group(
        filter_valid_vectors(candidates), ["embedding"], ["vec_id"], k + 1, "copy"
    )
    tiles = _Tiles.of(filter_valid_vectors(queries), pruned_df, slices, part_components)
    matches_by_query = tiles.best(_select_top_candidates, k).groupBy("query_id")
    cutoff_aggs = F.min("score").alias("cutoff"), F.max_by("vec_id", "rank").alias(
        "last_id"
    )
    return tiles.with_cutoffs(matches_by_query.agg(*cutoff_aggs)).best(
        _select_by_upper_bound, k
    )


@dataclass(frozen=True)
class _Tiles:
    """Candidate shards and query blocks, serialized as binary rows."""

    shards: DataFrame
    shard_count: int
    blocks: DataFrame
    block_count: int
    slices: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        slices: int,
        part_components: int,
    ) -> "_Tiles":
        """Split both inputs into partitions of about ``part_components`` components."""
        inputs = {"shard": materialize(candidates), "block": materialize(queries)}
        shapes = {name: get_count_and_dimension(df) for name, df in inputs.items()}
        dimension = max(dim for _, dim in shapes.values())
        fields = []
        for name, df in inputs.items():
            num_partitions = compute_num_partitions(
                shapes[name][0], dimension, part_components
            )
            fields += [
                _pack_vector_blocks(df, name, num_partitions, dimension),
                num_partitions,
            ]
        return cls(*fields, slices)

    def with_cutoffs(self, cutoffs: DataFrame) -> "_Tiles":
        """Join the query cutoffs to each block, making them available in all of its tiles."""
        block = _hash_partition_id("query_id", self.block_count).alias("block")
        block_cutoffs = cutoffs.groupBy(block).agg(
            F.collect_list(F.struct("*")).alias("cutoffs")
        )
        return replace(
            self, blocks=lookup_join(self.blocks, block_cutoffs, ["block"], "inner")
        )

    def best(self, selector: CandidateSelector, k: int) -> DataFrame:
        """Score the pairs ``selector`` picks in each tile and return the top ``k`` per query."""
        slices = self.slices

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_rows(batches):
                yield from _scan_tile(tile, slices, selector, k)

        candidates = replicate(self.shards, self.block_count, "block")
        queries = replicate(self.blocks, self.shard_count, "shard")
        tiles = candidates.join(queries.hint("merge"), ["shard", "block"])
        return top_k_matches(
            tiles.mapInArrow(scan_partition, "query_id long, vec_id long, score long"),
            k,
        )


def _hash_partition_id(id_column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_partitions)).cast("int")


def _pack_vector_blocks(
    df: DataFrame, name: str, num_partitions: int, dimension: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        vectors = group["embedding"]
        matrix = as_matrix(
            vectors, dimension, vectors.type.value_type.to_pandas_dtype()
        )
        if not group["is_wide"][0].as_py():
            matrix = matrix.astype(np.min_scalar_type(-1 - _max_abs_value(matrix)))
        arrays = {f"{name}_ids": group["vec_id"].to_numpy(), f"{name}_values": matrix}
        return pa.table(
            {name: group[name][:1]} | {key: [to_bytes(arrays[key])] for key in arrays}
        )

    is_wide = F.exists(
        "embedding",
        lambda x: ~x.between(-WIDE_COMPONENT_THRESHOLD, WIDE_COMPONENT_THRESHOLD),
    )
    keyed_df = df.withColumns(
        {name: _hash_partition_id("vec_id", num_partitions), "is_wide": is_wide}
    )
    schema = f"{name} int, {name}_ids binary, {name}_values binary"
    return materialize(
        keyed_df.groupBy(name, "is_wide").applyInArrow(pack_group, schema)
    )


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast two matrices to the fastest dtype that represents their inner products exactly."""
    bound = (
        (_max_abs_value(matrices[0]) + 1)
        * (_max_abs_value(matrices[1]) + 1)
        * matrices[0].shape[1]
    )
    if bound >= 2**62:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    return [
        matrix.astype(np.float64 if bound < 2**53 else np.int64) for matrix in matrices
    ]


def _scan_tile(
    tile: dict, slices: int, selector: CandidateSelector, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids = from_bytes(tile["block_ids"])
    candidate_ids = from_bytes(tile["shard_ids"])
    matrices = _cast_for_exact_matmul(
        *map(from_bytes, [tile["block_values"], tile["shard_values"]])
    )
    dtype = object if matrices[0].dtype == object else np.int64
    slice_pairs = list(
        zip(*[np.array_split(matrix, slices, axis=1) for matrix in matrices])
    )
    cutoff_by_query = {
        row["query_id"]: (row["cutoff"], row["last_id"])
        for row in tile.get("cutoffs", [])
    }
    cutoffs = np.array(
        [
            cutoff_by_query.get(query_id, (LOWEST, HIGHEST))
            for query_id in query_ids.tolist()
        ],
        dtype,
    )
    batch_size = max(1, SCORE_BATCH_SIZE // (len(candidate_ids) * slices))
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_ids), batch_size)
    ):
        partials = np.stack(
            [queries[batch] @ shard.T for queries, shard in slice_pairs]
        ).astype(dtype)
        is_other = query_ids[batch, None] != candidate_ids
        mask = selector(
            _PartialScores(partials, candidate_ids, is_other, cutoffs[batch]), k
        )
        rows, columns = np.nonzero(mask & is_other)
        scores = (
            partials[:, rows, columns]
            .sum(axis=0)
            .clip(LOWEST, HIGHEST)
            .astype(np.int64)
        )
        matches = {
            "query_id": query_ids[batch][rows],
            "vec_id": candidate_ids[columns],
            "score": scores,
        }
        yield pa.record_batch(matches).filter(scores >= cutoffs[batch, 0][rows])


def _select_top_candidates(lists: _PartialScores, k: int) -> np.ndarray:
    """Select the top ``k + 1`` entries of each list, since one of them may be a self-match."""
    top_n = min(k + 1, len(lists.ids))
    mask = np.zeros(lists.is_other.shape, bool)
    for partials in lists.partials:
        np.put_along_axis(
            mask, np.argpartition(partials, -top_n)[:, -top_n:], True, axis=1
        )
    return mask


def _select_by_upper_bound(lists: _PartialScores, k: int) -> np.ndarray:
    """Select the reported candidates whose upper bound reaches the refined cutoff.

    A list reports entries that exceed ``cutoff / slices``, or equal it with an id that wins the
    tie. Candidates reported by every list have exact scores, which are used to raise the cutoff.
    Scores below ``LOWEST`` are clamped and tie with it, so a cutoff of ``LOWEST`` prunes nothing.
    """
    cutoff = lists.bars[:, :1]
    last_id = lists.bars[:, 1:]
    slice_threshold = cutoff // len(lists.partials)
    remainder = cutoff % len(lists.partials)
    wins_tie = (remainder == 0) & (lists.ids <= last_id)
    reported = (lists.partials > slice_threshold) | (
        (lists.partials == slice_threshold) & wins_tie
    )
    upper_bounds = np.where(reported, lists.partials, slice_threshold).sum(axis=0)
    known_scores = np.where(reported.all(axis=0) & lists.is_other, upper_bounds, cutoff)
    refined_cutoff = np.partition(np.hstack([known_scores, *[cutoff] * k]), -k)[
        :, [-k]
    ].clip(None, HIGHEST)
    return (reported.any(axis=0) & (upper_bounds >= refined_cutoff)) | (
        cutoff == LOWEST
    )
