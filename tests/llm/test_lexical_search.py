"""Test BM25 ranking against brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadloom.llm import lexical_search
from loadloom.llm.lexical_search import BLOCK_BYTES, Bm25, rank_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_ranking(items, rows, k, k1=20, b=50):
    corpus = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    doc_freqs = Counter(term for _, term_freqs in corpus for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in corpus)
    rankings = []

    def score(text, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * len(corpus) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in set(terms(text)) & set(term_freqs)
        )

    for item_id, text in items:
        scores = sorted(
            (-score(text, term_freqs), doc_id)
            for doc_id, term_freqs in corpus
            if doc_id is not None
        )
        rankings += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(scores[:k], 1)
            if s
        ]
    return sorted(rankings, key=by_id)


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_bytes"), [(50, 20, 50, BLOCK_BYTES), (4, 12, 100, 300)]
)
def test_ranking_matches_brute_force(cramped, k, k1, b, block_bytes):
    rng = random.Random(k)
    random_rows = [
        (n, generate_text(rng, rng.randrange(40), 80)) for n in range(0, 900, 3)
    ]
    # Distinct texts with the same bag of query terms, another bag with a tied score, and a very long text.
    same_terms_rows = [(n, f"w70 W70,w71 only{n}") for n in range(1, 400, 6)]
    tied_rows = [(n, f"w70 w70 w71 w{n % 5 + 1}") for n in range(4, 400, 6)]
    rows = [
        *random_rows,
        *same_terms_rows,
        *tied_rows,
        (2000, generate_text(rng, 300_000, 5000)),
        *EDGE_CASE_ROWS,
    ]
    items = [(n, generate_text(rng, 8, 90)) for n in range(12)]
    items += [
        (20, "w70-w71 w70"),
        (21, "ÄPFEL Twice; id"),
        (22, None),
        (23, "?!"),
        (None, "one"),
    ]

    documents_df = with_conflicting_columns(
        documents(cramped, rows).repartition(5), "bag", "score", "item_id"
    )
    items_df = with_conflicting_columns(
        make_df(cramped, ITEMS_SCHEMA, [*items, items[0], (20, "a")]), "doc_id", "block"
    )
    rankings_df = rank_documents(items_df, documents_df, k, Bm25(k1, b), block_bytes)

    assert collect_tuples(rankings_df) == reference_ranking(items, rows, k, k1, b)


def test_each_task_emits_at_most_k_documents_per_item_despite_ties(spark, monkeypatch):
    # 300 equivalence classes of two documents each; for each item, all classes tie on score.
    rows = [
        (n - 50, f"shared w{n % 300}" if n < 600 else "some filler") for n in range(900)
    ]
    items = [(1, "shared"), (2, " ".join(f"w{n}" for n in range(300)))]
    original_scored = lexical_search._scored
    candidate_counts = []

    def spy_on_scored(*args):
        scored_df = original_scored(*args)
        candidate_counts.extend(
            collect_tuples(
                scored_df.groupBy(F.spark_partition_id(), "item_id").count(), "count"
            )
        )
        return scored_df

    monkeypatch.setattr(lexical_search, "_scored", spy_on_scored)
    monkeypatch.setattr(lexical_search, "PRODUCTS_AT_ONCE", 64)
    rankings_df = rank_documents(
        make_df(spark, ITEMS_SCHEMA, items), documents(spark, rows), k=7
    )
    assert collect_tuples(rankings_df) == reference_ranking(items, rows, 7)
    assert max(candidate_counts) == (7,)


def test_block_size_accounts_for_ranking_output_of_short_items(spark, monkeypatch):
    original_search = lexical_search._search
    block_sizes = []

    def spy_on_search(block, *args):
        block_sizes.append(len(block.ids))
        return original_search(block, *args)

    monkeypatch.setattr(lexical_search, "_search", spy_on_search)
    items = [(n, "a") for n in range(20)]
    rows = [(1, "a"), (2, "b")]
    rankings_df = rank_documents(
        make_df(spark, ITEMS_SCHEMA, items), documents(spark, rows), block_bytes=4000
    )
    assert collect_tuples(rankings_df) == reference_ranking(items, rows, 50)
    assert block_sizes == [10, 10]


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    rows = [(n, "common rare" if n == 7 else "common") for n in range(600)]
    rankings_df = rank_documents(
        make_df(spark, ITEMS_SCHEMA, [(1, "common rare")]), documents(spark, rows)
    )
    assert collect_tuples(rankings_df, "rank", "doc_id") == [(1, 7)]


@pytest.mark.parametrize(
    ("items", "rows"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None), (2, "b")])],
)
def test_returns_no_rows_without_matching_terms(spark, items, rows):
    rankings_df = rank_documents(
        make_df(spark, ITEMS_SCHEMA, items), documents(spark, rows)
    )
    assert (
        rankings_df.columns == ["item_id", "rank", "doc_id", "score"]
        and rankings_df.isEmpty()
    )
