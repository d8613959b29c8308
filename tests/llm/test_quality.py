"""Tests for perplexity scoring via sharded joins and the quality classification based on it."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loadloom.llm.perplexity import fit_sharded_model, compute_perplexities
from loadloom.llm.quality import (
    QualitySettings,
    classify_quality,
    drop_rejected,
    trusted_ids,
)
from tests.llm.support import (
    BEGIN,
    END,
    EDGE_CASE_ROWS,
    ReferenceKneserNey,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_tuples

REPEAT_WINDOW = 50


def recent_repeats(text):
    tokens = [BEGIN, *words(text), END]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    return sum(
        trigram in trigrams[max(0, n - REPEAT_WINDOW) : n]
        for n, trigram in enumerate(trigrams)
    )


def test_sharded_perplexity_matches_reference_model(spark):
    rng = random.Random(5)
    train_texts = [generate_text(rng, rng.randrange(80)) for _ in range(60)]
    periodic_texts = [
        " ".join(f"w{n % period}" for n in range(200)) for period in (1, 50, 51)
    ]
    texts = [
        *train_texts[:5],
        generate_text(rng, 2500, 600),
        *periodic_texts,
        *[text for _, text in EDGE_CASE_ROWS],
    ]
    model = fit_sharded_model(
        documents(spark, enumerate(train_texts)), shard_ngrams=700
    )
    assert model.shard_bits > 1

    docs_df = documents(spark, enumerate(texts))
    scores_df = compute_perplexities(
        docs_df, F.col("doc_id"), model, lanes=3, repeat_reach=REPEAT_WINDOW
    )

    reference = ReferenceKneserNey(train_texts, 3)
    lengths = [len(words(text)) + 1 for text in texts]
    assert collect_tuples(scores_df, "row", "n_repeats") == list(
        enumerate(map(recent_repeats, texts))
    )
    assert collect_tuples(scores_df, "row", "n_tokens", "perplexity") == [
        (
            doc_id,
            length,
            pytest.approx(10 ** (-reference.score(text) / length), rel=1e-5),
        )
        for doc_id, (text, length) in enumerate(zip(texts, lengths))
    ]


def test_uses_per_language_thresholds_and_classifies_edge_case_rows(spark):
    rng = random.Random(8)
    small_vocab = [(n, generate_text(rng, 150, 15), "plain") for n in range(60)]
    large_vocab = [
        (n, generate_text(rng, 150, 400, "r"), None) for n in range(100, 160)
    ]
    # Synthetic junk: symbol-prefixed words, and large-vocabulary text with the language "plain".
    junk = [
        (200, generate_text(rng, 150, prefix="#$"), None),
        (201, generate_text(rng, 150, 400, "r"), "plain"),
    ]
    unknown_language = [(300, generate_text(rng, 150, prefix="?"), "other")]
    rows = [*small_vocab, *large_vocab, *junk, *unknown_language, *EDGE_CASE_ROWS]
    trusted_df = make_df(
        spark, "doc_id long", [(n,) for n in [*range(45), *range(100, 145), 0, None]]
    )

    classified_df = classify_quality(
        with_conflicting_columns(documents(spark, rows), "is_kept"), trusted_df
    )

    actual = collect_tuples(classified_df, "doc_id", "is_kept", "threshold_from", "row")
    assert len(actual) == len(rows)
    # All words in the edge-case rows are out of vocabulary.
    oov_ids = {doc_id for doc_id, text in EDGE_CASE_ROWS if words(text)}
    assert {doc_id for doc_id, is_kept, *_ in actual if not is_kept} == {
        200,
        201,
        300,
        *oov_ids,
    }
    assert [
        doc_id for doc_id, _, threshold_from, _ in actual if threshold_from == "pooled"
    ] == [300]
    assert {extra for *_, extra in actual} == {"extra"}


def test_thresholds_and_classification_match_reference_model(cramped):
    rng = random.Random(9)
    vocab_sizes = {"few": 12, "many": 200, None: 60, "untrusted": 90}
    languages = rng.choices(list(vocab_sizes), k=160)
    rows = [
        (n, generate_text(rng, rng.randrange(3, 60), vocab_sizes[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    trusted_rows = [row for row in rows[:110] if row[2] != "untrusted"]
    settings = QualitySettings(max_training_texts=30, quantile=0.8, tolerance=1.1)

    def hash_text(text):
        return int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)

    train_texts = sorted({text for _, text, _ in trusted_rows}, key=hash_text)[:30]
    reference = ReferenceKneserNey(train_texts, 3)
    perplexities = {
        text: 10 ** (-reference.score(text) / (len(words(text)) + 1))
        for _, text, _ in rows
    }
    held_out = {
        (text, lang) for _, text, lang in trusted_rows if text not in train_texts
    }

    def classify(text, lang):
        lang_perplexities = [
            perplexities[other] for other, other_lang in held_out if other_lang == lang
        ]
        threshold = 1.1 * np.quantile(
            lang_perplexities or [perplexities[other] for other, _ in held_out], 0.8
        )
        threshold_from = "language" if lang_perplexities else "pooled"
        return (
            pytest.approx(threshold, rel=1e-5),
            threshold_from,
            perplexities[text] <= threshold,
        )

    args = (
        documents(cramped, rows),
        make_df(cramped, "doc_id long", trusted_rows),
        settings,
    )
    expected = [(n, *classify(text, lang)) for n, text, lang in rows]
    classified_df = classify_quality(*args)
    assert (
        collect_tuples(
            classified_df, "doc_id", "max_perplexity", "threshold_from", "is_kept"
        )
        == expected
    )
    kept_ids = [(n,) for n, *_, is_kept in expected if is_kept]
    assert (
        collect_tuples(drop_rejected(*args), "doc_id") == kept_ids
        and 100 < len(kept_ids) < 155
    )


def test_repeat_share_detects_repetition_of_common_words(spark):
    rng = random.Random(3)
    clean_rows = [(n, generate_text(rng, 150)) for n in range(60)]
    # Synthetic documents: two with short repeats, a passage repeated five times, and a very long one.
    repetitive_rows = [(200, "w1 " * 100 + "w2 " * 100), (201, "w1 w3 w2 w1 w5 " * 40)]
    benign_rows = [
        (300, "\n".join([generate_text(rng, 80)] * 5)),
        (301, generate_text(rng, 200_000, 60)),
    ]
    trusted_df = make_df(spark, "doc_id long", [(n,) for n, _ in clean_rows])

    docs_df = documents(spark, clean_rows + repetitive_rows + benign_rows)
    classified_df = classify_quality(
        docs_df, trusted_df, QualitySettings(repeat_reach=REPEAT_WINDOW)
    )

    assert collect_tuples(classified_df.filter("repeat_share > 0.5"), "doc_id") == [
        (200,),
        (201,),
    ]
    assert classified_df.filter("NOT is_kept").isEmpty()


def test_length_bands_use_separate_threshold_for_short_texts(spark):
    rng = random.Random(4)
    long_rows = [(n, generate_text(rng, 150, 15)) for n in range(60)]
    short_rows = [
        (n, generate_text(rng, rng.randrange(2, 9), 15)) for n in range(100, 200)
    ]
    # Synthetic junk: a few words with symbol suffixes.
    junk = [(300, "w1*** w2###"), (301, "w3$$$ w1&&& w2%%%")]
    trusted_df = make_df(
        spark, "doc_id long", [(n,) for n, _ in long_rows + short_rows[:80]]
    )

    settings = QualitySettings(length_bands=(25,))
    classified_df = classify_quality(
        documents(spark, long_rows + short_rows + junk), trusted_df, settings
    )

    assert collect_tuples(
        classified_df.filter("perplexity > band_max_perplexity"), "doc_id"
    ) == [(300,), (301,)]
    thresholds = set(
        collect_tuples(classified_df, "max_perplexity", "band_max_perplexity")
    )
    assert len(thresholds) == 2 and len({overall for overall, _ in thresholds}) == 1


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_when_none_are_trusted(spark, rows):
    classified_df = classify_quality(
        documents(spark, rows), make_df(spark, "doc_id long", [])
    )
    assert collect_tuples(classified_df, "is_kept") == [(True,)] * len(rows)


def test_trusts_only_high_quality_non_toxic_documents(spark):
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, None, 0), (5, 1, None)]
    trusted_df = trusted_ids(
        make_df(spark, "doc_id long, quality int, toxic int", labels)
    )
    assert collect_tuples(trusted_df) == [(1,), (5,)]
