"""Test nearest-neighbour and top-k inner product search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.llm.kd_tree import Cells, KdTree
from loadloom.llm.nearest import (
    build_index,
    chi_square_quantile,
    find_nearest_neighbours,
)
from loadloom.llm.top_k import HIGHEST, LOWEST, quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_tuples

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    (900, None),
    (901, [1, None]),
    (902, [NAN, 1]),
    (903, [1, -INF]),
    (None, [1, 1]),
]


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_conflicting_columns(df, "score", "shard", "query_id")


def top_k_by_score(scores, queries, k):
    ranked = []
    for query in queries:
        candidates = sorted(
            set(range(len(scores))) - {query}, key=lambda n: (-scores[query, n], n)
        )
        ranked += [
            (query, rank, n, scores[query, n])
            for rank, n in enumerate(candidates[:k], 1)
        ]
    return ranked


def test_kd_tree_yields_all_points_in_ascending_distance_order():
    points = np.random.default_rng(0).integers(0, 9, (777, 3)).astype(float)
    tree, order = KdTree.build(points, leaf_points=8)
    query = np.array([4.2, 0.1, 7.0])
    indices, distances = map(np.concatenate, zip(*tree.neighbours(query)))
    assert sorted(indices) == list(range(777))
    assert distances == pytest.approx(
        ((points[order[indices]] - query) ** 2).sum(axis=1)
    )
    assert (np.diff(distances) >= 0).all()


def test_cells_are_balanced_and_radius_search_prunes_without_missing_neighbours():
    points = np.random.default_rng(2).standard_normal((4096, 4))
    cells = Cells.fit(points[:1024], levels=6)
    cell_ids = cells.homes(points)
    assert np.bincount(cell_ids).max() < 2.5 * len(points) / 64
    for point in points[:20]:
        in_radius = ((points - point) ** 2).sum(axis=1) <= 0.3
        assert (
            set(cell_ids[in_radius]) <= set(probed := cells.within(point, 0.3))
            and len(probed) < 24
        )


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.95, 10) == pytest.approx(18.307, abs=1e-3)
    assert chi_square_quantile(0.99, 1) == pytest.approx(6.635, abs=1e-3)


def test_recall_increases_with_confidence_and_scores_are_exact(spark):
    matrix = np.random.default_rng(1).standard_normal((6000, 32))
    df = embeddings(spark, enumerate(matrix.tolist()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    queries = range(60)
    cosines = unit_vectors[:60] @ unit_vectors.T
    ground_truth = {
        (query, n) for query in queries for n in np.argsort(-cosines[query])[1:6]
    }
    index = build_index(df, part_components=50_000)

    def recall(confidence):
        actual = collect_tuples(
            find_nearest_neighbours(index, df.filter("vec_id < 60"), 5, confidence)
        )
        assert [row[:2] for row in actual] == [
            (q, rank) for q in queries for rank in range(1, 6)
        ]
        assert [row[3] for row in actual] == pytest.approx(
            [cosines[q, n] for q, _, n, _ in actual]
        )
        return len(ground_truth & {(query, n) for query, _, n, _ in actual}) / len(
            ground_truth
        )

    assert recall(0.3) < 0.9 <= recall(0.95) <= recall(1) == 1


def test_nearest_neighbour_search_breaks_ties_by_smallest_id_and_skips_invalid_vectors(
    spark,
):
    tied_rows = [(n, [2.0, 0.0]) for n in range(400, 0, -1)]
    rows = [
        *tied_rows,
        *tied_rows[:3],
        (500, [1e200]),
        (600, [0.0, 0.0]),
        (601, []),
        *INVALID_VECTORS,
    ]
    df = embeddings(spark, rows)
    index = build_index(df, part_components=100)
    assert index.shards.packed.count() == 1
    result_df = find_nearest_neighbours(
        index, df.filter("vec_id = 2 OR vec_id > 400"), 3
    )
    assert collect_tuples(result_df, "query_id", "vec_id", "score") == [
        *[(2, n, 1.0) for n in (1, 3, 4)],
        *[(500, n, 1.0) for n in (1, 2, 3)],
    ]


@pytest.mark.parametrize(("slices", "spread"), [(2, 2), (3, 40), (2, 2**28)])
def test_top_inner_products_match_brute_force(spark, slices, spread):
    matrix = np.random.default_rng(slices).integers(-spread, spread + 1, (300, 7))
    matrix[100:200], matrix[10], matrix[20] = matrix[0], 0, -np.abs(matrix[20])
    df = embeddings(spark, enumerate(matrix.tolist()))
    df = df.withColumn("embedding", F.col("embedding").cast("array<long>"))
    queries_df = df.filter("vec_id % 10 = 0")
    result_df = top_inner_products(queries_df, df, 5, slices, part_components=150)
    assert collect_tuples(result_df) == top_k_by_score(
        matrix @ matrix.T, range(0, 300, 10), 5
    )


def test_returns_all_quantized_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [-1.0, 1.0]),
        (1, [-1.0, 1.0]),
        (2, []),
        (3, [1e30]),
        *INVALID_VECTORS,
    ]
    df = quantize(embeddings(spark, rows))
    result_df = top_inner_products(df.filter("vec_id NOT IN (1, 2)"), df)
    assert collect_tuples(result_df) == [
        *[(0, 1, 3, HIGHEST), (0, 2, 2, 0), (0, 3, 1, -128 * 256 - 256)],
        *[(3, 1, 0, HIGHEST), (3, 2, 2, 0), (3, 3, 1, LOWEST)],
    ]


@pytest.mark.parametrize("k", [1, 3, 70])
def test_large_norm_vectors_are_included_with_exact_scores(spark, k):
    components = [0, 1, -1, 6e6, -6e6, 2.0**100, -(2.0**100), 2.0**101]
    vectors = [
        [6e6, 0, 0],
        [1, 0, 0],
        *np.random.default_rng(4).choice(components, (78, 3)).tolist(),
    ]
    df = quantize(embeddings(spark, enumerate(vectors)))
    quantized = np.array([[int(256 * x) for x in vector] for vector in vectors], object)
    scores = (quantized @ quantized.T).clip(LOWEST, HIGHEST)
    assert scores[0, 1] == 393_216_000_000
    result_df = top_inner_products(df, df, k, part_components=90)
    assert collect_tuples(result_df) == top_k_by_score(scores, range(80), k)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert collect_tuples(find_nearest_neighbours(build_index(df), df)) == []
    assert collect_tuples(top_inner_products(quantize(df), quantize(df))) == []
