"""Shared vector search helpers for validation, partition sizing and ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.plans.ordered import top_n_per_group

# Vector components per candidate shard or query block (4 MiB as doubles).
COMPONENTS_PER_PARTITION = 1 << 19


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return top_n_per_group(vectors, ["vec_id"], [F.desc("embedding")], 1, "rank").drop(
        "rank"
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension (at least 1)."""
    row_count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return row_count, max(dimension or 0, 1)


def compute_num_partitions(row_count: int, dimension: int, part_components: int) -> int:
    """Return the number of shards or blocks needed to hold ``row_count`` vectors."""
    return max(1, -(-row_count * dimension // part_components))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int, dtype: type
) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to ``dimension`` or the longest vector if longer."""
    lengths = pc.list_value_length(vectors).to_numpy()
    value_mask = np.arange(lengths.max(initial=dimension)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, dtype)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def top_k_matches(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, ranked from 1, with ties broken by smallest id."""
    ranked = top_n_per_group(
        scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
