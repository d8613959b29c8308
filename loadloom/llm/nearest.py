"""Approximate nearest neighbour search using stable projections (Sun et al., "SRS", 2014).

A Gaussian projection to ``m`` dimensions scales a squared distance by a chi-square variable with
``m`` degrees of freedom. A kd-tree yields candidates in order of increasing projected distance, and
each is scored on its full vector. The search stops once any point closer than the current ``k``-th
best would already have been visited, at the requested confidence level.

The top levels of the tree partition the points into shards. Each query searches its own cell first,
then only the other cells that the stopping condition cannot prune.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.kd_tree import Cells, KdTree
from loadloom.llm.packing import iter_rows, from_bytes, to_spark_schema, to_bytes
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

LEAF_POINTS = 256
# Projections sampled per cell to fit the top tree levels; at most about 2 ** 20 in total.
SAMPLE_PER_CELL = 64
MAX_CELL_LEVELS = 14
# Floating-point tolerance, so that all exact duplicates of the k-th best match are visited.
TOLERANCE = 1e-12

MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class _Parts(NamedTuple):
    """Cells split into size-bounded partitions.

    ``packed`` has one row per ``cell`` and ``part``; ``counts`` has each cell's ``parts`` count.
    """

    packed: DataFrame
    counts: DataFrame

    def for_each_part_of(
        self, other: "_Parts", part_col: str, other_part_col: str
    ) -> DataFrame:
        """Replicate each packed row once per partition of the same cell in ``other``."""
        joined = lookup_join(self.packed, other.counts, ["cell"], "inner")
        part_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        replicated = joined.withColumn(other_part_col, part_ids).drop("parts")
        return replicated.withColumnRenamed("part", part_col)


@dataclass(frozen=True)
class ProjectionIndex:
    """Index whose shards each store IDs, unit vectors and a kd-tree of their projections.

    Identical vectors are deduplicated to one point with the smallest ID. ``copies`` maps that ID to
    every ``copy_id`` in the duplicate group.
    """

    projection: np.ndarray
    cells: Cells
    shards: _Parts
    part_rows: int
    copies: DataFrame


def build_index(
    embeddings: DataFrame,
    num_projections: int = 10,
    seed: int = 0,
    part_components: int = COMPONENTS_PER_PARTITION,
) -> ProjectionIndex:
    """Index all valid vectors; see :func:`find_nearest_neighbours` for edge cases.

    Sampling is used only to fit the cell boundaries. Oversized cells are split into multiple
    shards.
    """
    vectors = materialize(_filter_nonzero_vectors(embeddings))
    dedup_aggs = F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    points = materialize(vectors.groupBy("embedding").agg(*dedup_aggs))
    members = vectors.withColumnRenamed("vec_id", "copy_id")
    duplicates = lookup_join(
        members, points.filter("copies > 1"), ["embedding"], "inner"
    )
    num_points, dimension = get_count_and_dimension(points)
    projection = np.random.default_rng(seed).standard_normal(
        (dimension, num_projections)
    )
    depth = min(
        (
            compute_num_partitions(num_points, dimension, part_components) - 1
        ).bit_length(),
        MAX_CELL_LEVELS,
    )
    is_sampled = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_points + 1)) < SAMPLE_PER_CELL << depth
    )
    cells = Cells.fit(_project_sample(points.filter(is_sampled), projection), depth)

    def build_shard(shard: pa.Table) -> list[np.ndarray]:
        unit_vectors = _normalize_vectors(shard["embedding"], dimension)
        tree, order = KdTree.build(unit_vectors @ projection, LEAF_POINTS)
        return [shard["vec_id"].to_numpy()[order], unit_vectors[order], *tree]

    part_rows = max(1, 2 * part_components // dimension)
    assigned = points.withColumn("cell", _assign_cell(projection, cells))
    packed, counts = _partition_cells(
        assigned, part_rows, build_shard, ["ids", "units", *KdTree._fields]
    )
    shards = _Parts(materialize(packed), counts)
    duplicates = duplicates.select("vec_id", "copy_id")
    return ProjectionIndex(
        projection, cells, shards, part_rows, materialize(duplicates)
    )


def find_nearest_neighbours(
    index: ProjectionIndex, queries: DataFrame, k: int = 5, confidence: float = 0.95
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Scores are exact cosine similarities in double precision. Each true neighbour is found with
    probability at least ``confidence``, so a value of 1 gives an exact search. Matches on the
    query's own ID are excluded, and ties are broken by the smaller ID.

    Rows are skipped if the ID is null or the vector is null, empty, all zeros or contains a
    non-finite value. Duplicate IDs are deduplicated by keeping the greatest vector. Shorter vectors
    are zero-padded and other columns are ignored. Returns no rows if either input is empty.
    """
    if k < 1 or not 0 < confidence <= 1:
        raise ValueError(
            "k and the confidence must be positive, and the latter 1 at most"
        )
    chi2_quantile = chi_square_quantile(confidence, index.projection.shape[1])
    # Fetch one extra point and one extra duplicate, since one of them may be the query itself.
    points = _find_nearest_points(index, queries, k + 1, chi2_quantile)
    duplicates = top_n_per_group(index.copies, ["vec_id"], ["copy_id"], k + 1, "copy")
    matches = lookup_join(points, duplicates, ["vec_id"])
    matches = matches.withColumn("vec_id", F.coalesce("copy_id", "vec_id"))
    return top_k_matches(matches.filter(F.col("vec_id") != F.col("query_id")), k)


def _find_nearest_points(
    index: ProjectionIndex, queries: DataFrame, k: int, chi2_quantile: float
) -> DataFrame:
    projection, cells = index.projection, index.cells
    assigned = materialize(
        _filter_nonzero_vectors(queries).withColumn(
            "cell", _assign_cell(projection, cells)
        )
    )
    unbounded = F.lit(-math.inf)
    local_matches = materialize(
        _search(index, assigned.withColumn("least", unbounded), k, chi2_quantile)
    )

    def route_to_other_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (
                _normalize_vectors(batch["embedding"], len(projection)) @ projection
            )
            squared_radii = _squared_search_radius(
                batch["least"].to_numpy(), chi2_quantile
            )
            for i, query_cell in enumerate(batch["cell"].to_numpy()):
                other_cells = np.setdiff1d(
                    cells.within(points[i], squared_radii[i]), query_cell
                )
                replicated = batch.take(np.full(len(other_cells), i))
                yield replicated.set_column(0, "cell", pa.array(other_cells))

    kth_scores = local_matches.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    bounded = lookup_join(assigned, kth_scores, ["vec_id"]).select(
        "cell", "vec_id", "embedding", F.coalesce("score", unbounded).alias("least")
    )
    other_matches = _search(
        index,
        bounded.mapInArrow(route_to_other_cells, bounded.schema),
        k,
        chi2_quantile,
    )
    return top_k_matches(local_matches.union(other_matches), k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma series expansion."""

    def cdf(x: float) -> float:
        shapes = (degrees_of_freedom / 2 + n for n in range(int(x) + 100))
        return sum(
            math.exp(s * math.log(x / 2) - x / 2 - math.lgamma(s + 1)) for s in shapes
        )

    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        embeddings.filter(F.exists("embedding", lambda x: x != 0))
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    matrix = as_matrix(vectors, dimension, np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimension]


def _project_sample(sample: DataFrame, projection: np.ndarray) -> np.ndarray:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (
                _normalize_vectors(batch["embedding"], len(projection)) @ projection
            )
            yield pa.record_batch({"points": [to_bytes(points)]})

    rows = sample.mapInArrow(project, "points binary").collect()
    projected_batches = [from_bytes(row.points) for row in rows]
    return np.concatenate([np.zeros((0, projection.shape[1])), *projected_batches])


def _assign_cell(projection: np.ndarray, cells: Cells) -> Column:
    @F.arrow_udf("long")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            cells.homes(_normalize_vectors(vectors, len(projection)) @ projection)
        )

    return find_cell("embedding")


def _squared_search_radius(
    min_score: float | np.ndarray, chi2_quantile: float
) -> float | np.ndarray:
    """Return the squared projected distance beyond which a cosine of ``min_score`` is unlikely."""
    return chi2_quantile * (2 - 2 * min_score + TOLERANCE)


def _partition_cells(
    df: DataFrame,
    max_rows: int,
    pack: Callable[[pa.Table], list[np.ndarray]],
    cols: list[str],
) -> _Parts:
    """Hash-partition cells into parts of up to about ``max_rows`` rows, packed as arrays."""
    schema = pa.schema(
        {"cell": pa.int64(), "part": pa.int64()} | dict.fromkeys(cols, pa.binary())
    )

    def pack_partition(partition: pa.Table) -> pa.Table:
        arrays = [[to_bytes(array)] for array in pack(partition.sort_by("vec_id"))]
        return pa.table(
            [partition["cell"][:1], partition["part"][:1], *arrays], schema=schema
        )

    df = materialize(df)
    counts = materialize(
        df.groupBy("cell").agg(F.ceil(F.count("*") / max_rows).alias("parts"))
    )
    part_id = F.pmod(F.xxhash64("vec_id"), "parts")
    grouped = (
        lookup_join(df, counts, ["cell"])
        .withColumn("part", part_id)
        .groupBy("cell", "part")
    )
    return _Parts(grouped.applyInArrow(pack_partition, to_spark_schema(schema)), counts)


def _search(
    index: ProjectionIndex, queries: DataFrame, k: int, chi2_quantile: float
) -> DataFrame:
    """Search each query's ``cell`` for the top ``k`` matches scoring ``least`` or higher."""
    projection = index.projection

    def pack_queries(block: pa.Table) -> list[np.ndarray]:
        unit_vectors = _normalize_vectors(block["embedding"], len(projection))
        return [block["vec_id"].to_numpy(), unit_vectors, block["least"].to_numpy()]

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_rows(batches):
            yield _search_tile(tile, projection, k, chi2_quantile)

    blocks = _partition_cells(
        queries, index.part_rows, pack_queries, ["query_ids", "queries", "least"]
    )
    tiles = index.shards.for_each_part_of(blocks, "shard", "block").join(
        blocks.for_each_part_of(index.shards, "block", "shard").hint("merge"),
        ["cell", "shard", "block"],
    )
    return top_k_matches(
        tiles.mapInArrow(search_tiles, to_spark_schema(MATCH_SCHEMA)), k
    )


def _search_tile(
    tile: dict, projection: np.ndarray, k: int, chi2_quantile: float
) -> pa.RecordBatch:
    tree = KdTree(*[from_bytes(tile[name]) for name in KdTree._fields])
    ids = from_bytes(tile["ids"])
    unit_vectors = from_bytes(tile["units"])
    queries = zip(
        *[from_bytes(tile[name]) for name in ("query_ids", "queries", "least")]
    )
    matches = []
    for query_id, query, min_score in queries:
        best_ids, scores = ids[:0], np.zeros(0)
        for candidates, distances in tree.neighbours(query @ projection):
            if distances[0] > _squared_search_radius(min_score, chi2_quantile):
                break
            similarities = np.einsum("ij,j->i", unit_vectors[candidates], query)
            meets_threshold = similarities >= min_score
            if meets_threshold.any():
                best_ids = np.concatenate([best_ids, ids[candidates[meets_threshold]]])
                scores = np.concatenate([scores, similarities[meets_threshold]])
                top_k = np.lexsort((best_ids, -scores))[:k]
                best_ids, scores = best_ids[top_k], scores[top_k]
                min_score = scores[-1] if len(best_ids) == k else min_score
        matches.append((np.full(len(best_ids), query_id), best_ids, scores))
    return pa.record_batch(
        list(map(np.concatenate, zip(*matches))), schema=MATCH_SCHEMA
    )
