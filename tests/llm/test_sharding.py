"""Shards are balanced by bytes, tokens and rows, with duplicate texts in the same shard."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loadloom.llm.sharding import assign_shards, with_slots, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import as_pandas, collect_tuples


def make_varied_rows(count):
    rng = random.Random(6)
    shapes = [
        (rng.choice([1, 3, 12]), int(rng.lognormvariate(3, 1))) for _ in range(count)
    ]
    return [
        (n, f"{n} " + f"{'x' * word_length} " * word_count)
        for n, (word_length, word_count) in enumerate(shapes)
    ]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_varied_rows(3000))
    sharded_df = assign_shards(docs_df, 4, lane_groups=700)
    rows = as_pandas(sharded_df).assign(
        tokens=lambda df: df.text.str.count(" "), rows=1
    )
    loads = rows.groupby("shard")[["size", "tokens", "rows"]].sum()
    skew = loads.max() / loads.mean()
    assert list(loads.index) == [0, 1, 2, 3]
    assert skew["size"] < 1.005 and skew["tokens"] < 1.03 and skew["rows"] < 1.03
    resharded_df = assign_shards(docs_df.repartition(7), 4, lane_groups=700)
    assert collect_tuples(resharded_df, "doc_id", "shard") == collect_tuples(
        sharded_df, "doc_id", "shard"
    )


def reference_packing(texts, num_shards):
    """Assign each distinct text to a shard using sequential greedy bin packing."""
    text_counts = Counter(texts)
    demands = {
        t: n * np.array([len(t) + 1, len(t.split()), 1]) for t, n in text_counts.items()
    }
    totals = sum(demands.values()).astype(float)

    def compute_capacity(metric):
        sizes = sorted(demand[metric] for demand in demands.values())
        remaining_shards = num_shards
        while sizes and sizes[-1] * remaining_shards > sum(sizes):
            sizes = sizes[:-1]
            remaining_shards = remaining_shards - 1
        return np.ceil(sum(sizes) / remaining_shards)

    def sort_key(text):
        digest = int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)
        return -max(demands[text] / totals), digest

    free_capacity = [
        np.array([compute_capacity(m) for m in range(3)]) for _ in range(num_shards)
    ]
    assignments = {}
    for text in sorted(demands, key=sort_key):
        required_bytes = min(
            demands[text][0], max(capacity[0] for capacity in free_capacity)
        )
        candidates = [
            n for n in range(num_shards) if free_capacity[n][0] >= required_bytes
        ]
        assignments[text] = max(
            candidates,
            key=lambda n: (free_capacity[n] * (demands[text] / totals**2)).sum(),
        )
        free_capacity[assignments[text]] -= demands[text]
    return assignments


@pytest.mark.parametrize(("count", "shards"), [(900, 5), (40, 8)])
def test_shard_assignments_match_reference_packing(spark, count, shards):
    texts = [text for _, text in make_varied_rows(count)]
    texts += random.Random(1).choices(texts[:10], range(1, 11), k=count // 2) + [
        "long " * 9000
    ]
    sharded_df = assign_shards(documents(spark, enumerate(texts)), shards)
    assert dict(collect_tuples(sharded_df, "text", "shard")) == reference_packing(
        texts, shards
    )


def test_breaks_ties_by_lowest_shard_id(spark):
    sharded_df = assign_shards(documents(spark, [(1, "a"), (2, "b")]), 5)
    assert collect_tuples(sharded_df, "shard") == [(0,), (1,)]


def test_many_short_duplicates_do_not_skew_row_counts(spark):
    short_rows = [(10_000 + n, f"ok {n % 40}") for n in range(640)]
    rows = as_pandas(
        assign_shards(
            documents(spark, make_varied_rows(1500) + short_rows), 8, lane_groups=400
        )
    )
    rows = rows.assign(tokens=rows.text.str.split().str.len(), rows=1)
    loads = rows.groupby("shard")[["size", "tokens", "rows"]].sum()
    deviation = (loads / loads.mean() - 1).abs().max()
    assert (
        deviation["size"] < 0.005
        and deviation["tokens"] < 0.03
        and deviation["rows"] < 0.03
    )


def test_large_groups_are_not_split_and_other_shards_stay_balanced(cramped):
    duplicates = [(5000 + n, None) for n in range(500)]
    oversized = [(9000, "giant " * 40_000)]
    rows = as_pandas(
        assign_shards(
            documents(cramped, make_varied_rows(1000) + duplicates + oversized), 4
        )
    )
    assert rows[rows.text.isna()].shard.nunique() == 1
    smallest, _, second_largest, largest = sorted(rows.groupby("shard")["size"].sum())
    assert largest == 240_001 and second_largest < 1.01 * smallest


def test_edge_case_rows_get_contiguous_slots_and_are_written(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "shard", "slot", "size"
        ),
        3,
    )
    rows = as_pandas(with_slots(sharded_df))
    assert sorted(rows["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    assert set(rows["row"]) == {"extra"}

    write_shards(sharded_df.select("doc_id", "text", "shard"), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "shard", "text") == collect_tuples(
        sharded_df, "shard", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_slots(assign_shards(documents(spark, []), 8))
        .agg(F.count("slot"))
        .first()[0]
        == 0
    )
