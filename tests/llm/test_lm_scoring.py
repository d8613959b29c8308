"""Test automaton-based language model scoring against a word-by-word Kneser-Ney reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadloom.llm.lm_scoring import score_documents
from tests.llm.support import (
    BEGIN,
    END,
    EDGE_CASE_ROWS,
    ReferenceKneserNey,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples

RNG = random.Random(3)
ROWS = [
    *[(doc_id, generate_text(RNG, RNG.randrange(60))) for doc_id in range(90)],
    (91, generate_text(RNG, 3000)),
    (93, generate_text(RNG, 700, vocabulary=900)),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_multiple_blocks(spark, order):
    training_texts = [
        text for doc_id, text in ROWS if doc_id is not None and doc_id % 3
    ]
    model = ReferenceKneserNey(training_texts, order)
    counts = Counter(token for text in training_texts for token in [*words(text), END])
    total_tokens = sum(counts.values())

    def build_expected_row(doc_id, text):
        tokens = [*words(text), END]
        unigram_score = sum(
            math.log10((counts[t] + 1) / (total_tokens + len(counts) + 1))
            for t in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        return (
            doc_id,
            bool((doc_id or 0) % 3),
            len(tokens),
            in_vocab_count,
            total_tokens,
            unigram_score,
            model.score(text),
        )

    documents_df = with_conflicting_columns(
        documents(spark, ROWS), "score", "is_training", "block"
    )
    actual = collect_tuples(
        score_documents(documents_df, F.col("doc_id") % 3 != 0, order, block_bytes=1500)
    )
    expected = sorted((build_expected_row(*row) for row in ROWS), key=by_id)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [pytest.approx(row[5:]) for row in expected]


@pytest.mark.parametrize(
    "context", [(), (BEGIN,), ("w1",), ("w1", "w2"), ("new", "w1")]
)
def test_reference_probabilities_sum_to_one_for_any_context(context):
    model = ReferenceKneserNey([text for _, text in ROWS], 3)
    outcomes = [*model.successors[()], "never seen"]
    assert sum(
        model.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)


def test_scores_empty_texts_without_higher_order_ngrams(spark):
    scores_df = score_documents(documents(spark, [(1, None), (2, "")]), F.lit(True))
    expected = ReferenceKneserNey(["", ""], 3).score("")
    assert (
        collect_tuples(scores_df, "n_tokens", "score")
        == [(1, pytest.approx(expected))] * 2
    )


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(documents(spark, [(1, "a b c")]), F.lit(False))
    assert collect_tuples(scores_df) == [(1, False, 4, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(score_documents(documents(spark, []), F.lit(True))) == []
